"""Job settings: tracked assets, asset keywords, forum channels and the sentiment lexicon."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

Keywords = Mapping[str, str]
"""Maps lower-case keywords to tickers in priority order. A title is tagged with its highest-priority match."""

Lexicon = Mapping[str, str]
"""Maps terms to a polarity, `BULLISH` or `BEARISH`. Terms are plain text, not patterns."""

BULLISH = "bullish"
BEARISH = "bearish"
UNKNOWN_KEYWORD = "unknown"
UNKNOWN_SYMBOL = "UNKNOWN"


class Asset(NamedTuple):
    """A tracked asset. `coin_id` is its identifier in the price feed."""

    symbol: str
    coin_id: str
    coin_name: str
    category: str


# The assets tracked by default.
ASSETS = (
    Asset("BTC", "bitcoin", "Bitcoin", "Layer 1"),
    Asset("ETH", "ethereum", "Ethereum", "Layer 1"),
    Asset("BNB", "binancecoin", "Binance Coin", "Exchange"),
    Asset("SOL", "solana", "Solana", "Layer 1"),
    Asset("XRP", "ripple", "Ripple", "Payments"),
    Asset("DOGE", "dogecoin", "Dogecoin", "Meme"),
    Asset("ADA", "cardano", "Cardano", "Layer 1"),
    Asset("DOT", "polkadot", "Polkadot", "Interoperability"),
)

# The keywords for the default assets, highest priority first.
KEYWORDS = {
    "bitcoin": "BTC",
    "btc": "BTC",
    "ethereum": "ETH",
    "eth": "ETH",
    "binance": "BNB",
    "bnb": "BNB",
    "solana": "SOL",
    "sol": "SOL",
    "ripple": "XRP",
    "xrp": "XRP",
    "dogecoin": "DOGE",
    "doge": "DOGE",
    "cardano": "ADA",
    "ada": "ADA",
    "polkadot": "DOT",
    "dot": "DOT",
}

# The forum channels tracked by default.
CHANNELS = (
    "CryptoCurrency",
    "Bitcoin",
    "CryptoMarkets",
    "Ethereum",
    "Dogecoin",
    "Altcoin",
    "DeFi",
    "BitcoinBeginners",
    "NFT",
    "CryptoMoonShots",
)

# The default sentiment terms, in alphabetical order. Upper-case terms match in whole-word mode only.
BULLISH_TERMS = (
    "accumulation",
    "ATH",
    "break resistance",
    "breakout",
    "bullish",
    "bullish reversal",
    "bullish sentiment",
    "bullrun",
    "buy",
    "diamond hands",
    "entry point",
    "green",
    "HODL",
    "holding",
    "massive gains",
    "moon",
    "moonshot",
    "new high",
    "next leg up",
    "oversold",
    "parabolic",
    "price discovery",
    "pump",
    "rally",
    "rocket",
    "run up",
    "skyrocket",
    "squeeze",
    "strong support",
    "support level",
    "undervalued",
    "uptrend",
)
BEARISH_TERMS = (
    "bear flag",
    "bearish",
    "bearish divergence",
    "bleeding",
    "bloodbath",
    "breakdown",
    "capitulation",
    "crash",
    "death cross",
    "downtrend",
    "dump",
    "failed breakout",
    "fake pump",
    "fear",
    "FUD",
    "liquidation",
    "lower low",
    "manipulation",
    "market crash",
    "overbought",
    "panic",
    "price rejection",
    "red",
    "resistance failure",
    "rug pull",
    "scam",
    "sell pressure",
    "sell wall",
    "selloff",
    "short squeeze fail",
    "trend reversal",
    "weak hands",
)
LEXICON = dict.fromkeys(BULLISH_TERMS, BULLISH) | dict.fromkeys(BEARISH_TERMS, BEARISH)

# The fact table covers dates after the cutoff; the calendar dimension's start and end dates are inclusive.
FACT_CUTOFF = date(2025, 6, 1)
CALENDAR = (date(2025, 1, 1), date(2025, 12, 31))


@dataclass(frozen=True)
class Settings:
    """Configuration shared by the warehouse jobs. A `cutoff` of None keeps all dates in the fact table."""

    assets: Sequence[Asset] = ASSETS
    keywords: Keywords = field(default_factory=KEYWORDS.copy)
    channels: Sequence[str] = CHANNELS
    lexicon: Lexicon = field(default_factory=LEXICON.copy)
    cutoff: date | None = FACT_CUTOFF
    calendar: tuple[date, date] = CALENDAR
