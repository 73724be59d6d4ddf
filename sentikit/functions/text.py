"""Review text cleaning and tokenizing as Spark column expressions.

The cleaning keeps the classic behaviour of the pipeline this library serves:
a greedy markup strip per line, then letters and spaces only, squeezed spaces
and lower case.  Every step is a built-in expression, so a whole chain runs in
one generated stage with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the cleaning steps, applied in this order.
MARKUP_PATTERN = "<.*/>"  # from a '<' to the last '/>' on the same line
# Anything but ASCII letters and the space.  Java takes ten times as long for the same class written as [^A-Za-z ].
NON_LETTER_PATTERN = "[[^A-Za-z]&&[^ ]]+"
SPACE_RUN_PATTERN = "  +"  # two or more spaces, squeezed to one
TOKEN_GAP_PATTERN = "\\W"  # tokens are split at non-word characters

# Spark's default English stop-word list (StopWordsRemover, "english"), 181 words.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she", "her",
    "hers", "herself", "it", "its", "itself", "they", "them", "their", "theirs",
    "themselves", "what", "which", "who", "whom", "this", "that", "these", "those",
    "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if",
    "or", "because", "as", "until", "while", "of", "at", "by", "for", "with",
    "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where",
    "why", "how", "all", "any", "both", "each", "few", "more", "most", "other",
    "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's",
    "what's", "when's", "where's", "who's", "why's", "would",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_markup(text: str | Column) -> Column:
    """Delete, on each line, the span from the first '<' to the last '/>'.

    Java's '.' stops at LF, CR, U+0085, U+2028 and U+2029, so spans never
    cross a line end.  Tags that do not end in '/>' are left alone.
    """
    return F.regexp_replace(_col(text), MARKUP_PATTERN, "")


def clean_text(text: str | Column) -> Column:
    """Strip markup, keep ASCII letters and spaces, squeeze spaces, lower-case."""
    kept = F.regexp_replace(strip_markup(text), NON_LETTER_PATTERN, "")
    return F.lower(F.regexp_replace(kept, SPACE_RUN_PATTERN, " "))


def clean_text_sql(column: str) -> str:
    """The same cleaning as a SQL expression, for SQLTransformer stages."""
    return (
        f"lower(regexp_replace(regexp_replace(regexp_replace(`{column}`, "
        f"'{MARKUP_PATTERN}', ''), '{NON_LETTER_PATTERN}', ''), '{SPACE_RUN_PATTERN}', ' '))"
    )


def tokenize(text: str | Column) -> Column:
    """Lower-case and split at non-word characters, dropping empty tokens.

    Equal to ``RegexTokenizer(pattern="\\W")``; a null text gives null.
    """
    return F.filter(F.split(F.lower(_col(text)), TOKEN_GAP_PATTERN), lambda t: F.length(t) > 0)


def remove_stop_words(tokens: str | Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words, ignoring case, keeping order and repeats of the rest."""
    lowered = sorted({w.lower() for w in stop_words})
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(lowered))


def truncated_text(value: str | Column, width: int = 5) -> Column:
    """The first ``width`` characters of a number's decimal text: 66.666... -> '66.66'."""
    return F.substring(_col(value).cast("string"), 1, width)
