"""JSON text columns: strict parsing, Python-literal tolerant parsing, field access.

Stored attribute columns hold JSON text, but some rows were written as Python
literals (single-quoted strings, ``None``, ``True``, ``False``).  The tolerant
parser rewrites those literals into JSON with built-in string functions and
then parses into a VARIANT, which keeps an absent key apart from a key present
as null.  Tuples, sets and truncated text do not parse and give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens of a Python literal: a single-quoted string, a double-quoted string,
# a run of other characters, or a lone quote (unterminated text).  Possessive
# quantifiers keep the regex engine from recursing on long strings.
_TOKEN = r"""('[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^'"]++|['"])"""

# A quote with its own backslash; pairs of backslashes before it stand for themselves.
_ESCAPED_QUOTE = r"""(?<!\\)((?:\\\\)*+)\\(['"])"""

# Follows the text when it is parsed, to tell whether anything else did.
_END = "~end of text~"

_BLANK = r"(?U)^\s*$"


def is_blank(col: Column) -> Column:
    """True for empty or whitespace-only text (NULL stays NULL)."""
    return col.rlike(_BLANK)


def literal_to_json(text: Column) -> Column:
    """Rewrite Python-literal text as JSON text; JSON text passes unchanged."""
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 1)

    def rewrite(tok: Column) -> Column:
        single_quoted = tok.startswith("'") & (F.length(tok) >= 2)
        inner = F.substring(tok, F.lit(2), F.length(tok) - 2)
        as_json_string = F.concat(
            F.lit('"'),
            F.regexp_replace(F.regexp_replace(inner, _ESCAPED_QUOTE, "$1$2"), '"', '\\\\"'),
            F.lit('"'))
        bare = F.regexp_replace(
            F.regexp_replace(F.regexp_replace(tok, r"\bNone\b", "null"), r"\bTrue\b", "true"),
            r"\bFalse\b", "false")
        return (F.when(single_quoted, as_json_string)
                .when(tok.startswith('"'), tok)
                .otherwise(bare))

    return F.array_join(F.transform(tokens, rewrite), "")


def parse_strict(text: Column) -> Column:
    """VARIANT of strict JSON text; NULL for anything that is not one JSON value.

    The parser stops after the first value, so the text is parsed as the first
    of two array elements: when the known second one comes next, nothing else
    followed the value.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == _END, F.try_variant_get(both, "$[0]", "variant"))


def parse_lenient(text: Column) -> Column:
    """VARIANT of JSON or Python-literal text; blank or bad text gives NULL.

    Strict JSON is tried first; only text that fails it goes through the
    literal rewrite, which leaves JSON text unchanged, so the result is the
    same as rewriting everything while most rows skip the tokenizer.
    """
    return F.when(~is_blank(text), F.coalesce(parse_strict(text), parse_strict(literal_to_json(text))))


def is_object(v: Column) -> Column:
    """True when the VARIANT holds a JSON object (NULL input gives False)."""
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def as_array(v: Column) -> Column:
    """The VARIANT as ``array<variant>``, NULL when it is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def field(v: Column, path: str, type_: str = "variant") -> Column:
    """A field of a VARIANT, NULL when absent or not castable."""
    return F.try_variant_get(v, path, type_)


def has_key(v: Column, path: str) -> Column:
    """True when the key exists (even if its value is null)."""
    return F.try_variant_get(v, path, "variant").isNotNull()


def is_null_value(v: Column, path: str) -> Column:
    """True when the key exists and holds JSON null."""
    return F.coalesce(F.is_variant_null(F.try_variant_get(v, path, "variant")), F.lit(False))


def value_text(v: Column, path: str) -> Column:
    """Field as text: NULL when absent or null; strings unquoted, others as JSON."""
    return F.try_variant_get(v, path, "string")

