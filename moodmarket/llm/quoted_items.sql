-- The benchmark items that a document holds letter for letter. Decontamination must find at least these.
SELECT doc_id, item_id
FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)
