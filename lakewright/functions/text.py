"""Post text cleaning and label normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import as_col

# Sentiment labels and their scores; any other label scores 0.
SENTIMENT_SCORES = {"positive": 1, "neutral": 0, "negative": -1}

# Aspect labels as they arrive (Indonesian) and their English names, in the
# order of the aspect dimension's keys 1..6; any other label is General.
ASPECT_NAMES = {
    "kualitas": "Quality",
    "pengiriman": "Delivery",
    "harga": "Price",
    "layanan": "Service",
    "durabilitas": "Durability",
    "umum": "General",
}
DEFAULT_ASPECT = "General"

# Emoji and symbol blocks removed from post text.
EMOJI_RANGES = (
    ("1F300", "1FAFF"),
    ("2600", "27BF"),
    ("1F1E6", "1F1FF"),
    ("2190", "21FF"),
    ("2300", "23FF"),
    ("FE00", "FE0F"),
    ("2B00", "2BFF"),
)

_EMOJI_CLASS = "[" + "".join(f"\\x{{{a}}}-\\x{{{b}}}" for a, b in EMOJI_RANGES) + "]"
_WS = r"[\s\x{1C}-\x{1F}]"
# White space other than one plain space, which would be replaced by itself.
_WIDE_WS = f" {_WS}+|(?! ){_WS}+"


def clean_text(c) -> Column:
    """Drop links, mentions, emoji and ``#``; collapse white space; trim.

    NULL gives ''. Steps run in this order, as chained native regex replaces.
    """
    t = F.coalesce(as_col(c), F.lit(""))
    t = F.regexp_replace(t, r"(?U)https?://\S+", "")
    t = F.regexp_replace(t, r"@[\p{L}\p{N}_]+", "")
    t = F.regexp_replace(t, _EMOJI_CLASS, "")
    t = F.replace(t, F.lit("#"), F.lit(""))
    t = F.regexp_replace(t, "(?U)" + _WIDE_WS, " ")
    return F.trim(t)


def normalize_label(c) -> Column:
    """Trimmed, lower-cased label; NULL gives ''."""
    return F.coalesce(
        F.lower(F.regexp_replace(as_col(c), r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$", "")),
        F.lit(""))


def _map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def sentiment_score(normalized) -> Column:
    """+1, 0 or -1 for a normalised sentiment label; unknown labels give 0."""
    return F.coalesce(F.try_element_at(_map_literal(SENTIMENT_SCORES), as_col(normalized)),
                      F.lit(0)).cast("bigint")


def aspect_english(normalized) -> Column:
    """English aspect name of a normalised aspect label; unknown gives General."""
    return F.coalesce(F.try_element_at(_map_literal(ASPECT_NAMES), as_col(normalized)),
                      F.lit(DEFAULT_ASPECT))
