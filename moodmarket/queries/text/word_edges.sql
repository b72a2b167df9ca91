-- `text` in lower case, with a mark at each end and around every character that is no letter or digit.
-- A title holds a term as a whole word exactly if the marked title contains the marked term.
chr(1) || regexp_replace(lower(text), '([^\p{L}\p{Nd}])', chr(1) || '\1' || chr(1), 'g') || chr(1)
