"""Normalising literal text (baskets, click payloads) to canonical JSON.

The exports hold nested values as text that is mostly a Python literal
(single quotes, ``None``/``True``, tuples) and sometimes JSON. Every job reads
them through one rule:

* valid JSON is re-serialised;
* otherwise the text is read as a Python literal (tuples become lists);
* anything else (null, empty text, junk, trailing junk) is unreadable.

Canonical text is compact JSON with object keys sorted, non-ASCII kept as is,
so equal values always give equal text and normalising twice equals once.

Two paths produce it:

* a native fast path for the shapes that make up nearly all rows - a flat
  object, or a list of flat objects, whose values are integers, plain
  decimals or quoted strings free of quotes, backslashes and control
  characters. For those, swapping ``'`` for ``"`` is exact, and
  ``to_json(try_parse_json(...))`` sorts keys and compacts the text on the JVM;
* an Arrow ``pandas_udf`` for every other non-null row. Rows served by the
  fast path reach the UDF as nulls, so Python only parses the odd rows.
"""

from __future__ import annotations

import ast
import json
import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartwheel.functions import ship_with_tasks

ship_with_tasks(__name__)

# Building blocks of the fast-path grammar (Java regular expressions).
_SP = " *"
_DQ_STR = r'"[^"\'\\\x00-\x1f]*"'
_ANY_STR = r"(?:'[^\"'\\\x00-\x1f]*'|" + _DQ_STR + ")"
# Integers up to 18 digits; decimals with at most 15 significant digits and
# no trailing zero, which Python prints back unchanged.
_INT = r"(?:0|-?[1-9][0-9]{0,17})"
_DEC = r"(?:-?[1-9][0-9]{0,8}\.[0-9]{0,5}[1-9]|-?0\.[1-9][0-9]{0,5})"


def _shape(key: str, scalar: str) -> str:
    # Repeats are possessive: backtracking into them would use stack space per item.
    pair = key + _SP + ":" + _SP + scalar
    obj = r"\{" + _SP + "(?:" + pair + "(?:" + _SP + "," + _SP + pair + ")*+)?" + _SP + r"\}"
    lst = r"\[" + _SP + "(?:" + obj + "(?:" + _SP + "," + _SP + obj + ")*+)?" + _SP + r"\]"
    return "(?:" + obj + "|" + lst + ")"


# Python-style: either quote, values are numbers or strings.
_PY_SIMPLE = _shape(_ANY_STR, "(?:" + _DEC + "|" + _INT + "|" + _ANY_STR + ")")
# JSON-style: double quotes only, so the JSON words are allowed as values.
_JSON_SIMPLE = _shape(_DQ_STR, "(?:" + _DEC + "|" + _INT + "|" + _DQ_STR + "|true|false|null)")
SIMPLE_LITERAL = "^(?:" + _PY_SIMPLE + "|" + _JSON_SIMPLE + r")\z"


def _reject_constant(name: str):
    raise ValueError(name)


def _jsonable(value):
    """Convert a parsed literal to JSON-compatible values, or raise."""
    if value is None or isinstance(value, (bool, str)):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            raise ValueError("not finite")
        return value
    if isinstance(value, (list, tuple)):
        return [_jsonable(v) for v in value]
    if isinstance(value, dict):
        out = {}
        for key, val in value.items():
            if isinstance(key, str):
                name = key
            elif key is None or isinstance(key, (bool, int, float)):
                name = json.dumps(key)
            else:
                raise ValueError("unsupported key")
            out[name] = _jsonable(val)
        return out
    raise ValueError("unsupported value")


def canonical_text(text):
    """Canonical JSON for one literal text, or None when it is unreadable."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except Exception:
        try:
            value = ast.literal_eval(text)
        except Exception:
            return None
    try:
        out = json.dumps(_jsonable(value), sort_keys=True, separators=(",", ":"),
                         ensure_ascii=False, allow_nan=False)
        out.encode("utf-8")     # half of a surrogate pair can't be stored
        return out
    except Exception:
        return None


def _canonical_batch(texts: pd.Series) -> pd.Series:
    return texts.map(canonical_text, na_action="ignore")


# Marked non-deterministic so the optimizer evaluates it once per row instead
# of copying it into every filter and projection that reads its result.
_canonical_udf = F.pandas_udf(_canonical_batch, StringType()).asNondeterministic()


def native_canonical(text: Column) -> Column:
    """Canonical JSON for fast-path rows; null for every other row."""
    return F.when(text.rlike(SIMPLE_LITERAL),
                  F.to_json(F.try_parse_json(F.translate(text, "'", '"'))))


def canonical_json(text: Column) -> Column:
    """Canonical JSON text of a literal column; null when unreadable or null."""
    native = native_canonical(text)
    leftover = F.when(text.isNotNull() & native.isNull(), text)
    return F.coalesce(native, _canonical_udf(leftover))


def with_canonical(df, source: str, name: str):
    """Add ``name`` = canonical JSON of column ``source`` as DataFrame steps.

    The fast-path result is a column of its own, so the pattern match and
    the JVM parse run once per row, and only the rows it leaves null are
    passed to the Python fallback.
    """
    text = F.col(source)
    df = df.withColumn("_native", native_canonical(text))
    leftover = F.when(text.isNotNull() & F.col("_native").isNull(), text)
    return df.withColumn(name, F.coalesce(F.col("_native"), _canonical_udf(leftover))).drop("_native")


def json_kind(canonical: Column) -> Column:
    """'object', 'list' or 'scalar' for canonical JSON text (null stays null)."""
    first = F.substring(canonical, 1, 1)
    return (F.when(canonical.isNull(), F.lit(None).cast("string"))
            .when(first == "{", F.lit("object"))
            .when(first == "[", F.lit("list"))
            .otherwise(F.lit("scalar")))


def normalize_object_text(text: Column) -> Column:
    """Click payload rule: canonical JSON, ``{}`` for null or unreadable text."""
    return F.coalesce(canonical_json(text), F.lit("{}"))


def normalize_list_text(text: Column, lists_only: bool = False) -> Column:
    """Basket rule: canonical JSON, ``[]`` for null or unreadable text.

    With ``lists_only`` a readable value that is not a list also becomes
    ``[]``, as the CSV export of the transactions requires.
    """
    canon = canonical_json(text)
    if lists_only:
        canon = F.when(json_kind(canon) == "list", canon)
    return F.coalesce(canon, F.lit("[]"))
