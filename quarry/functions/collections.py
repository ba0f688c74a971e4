"""Column expressions over arrays, maps and mixed JSON values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_list(c: Column, element_type: str = "string") -> Column:
    """A JSON array as an array; any other value as a one-element array.

    Values holding either a list or a bare scalar (``[1,2]``, ``3``) become
    ``[1, 2]`` and ``[3]``, ready to ``explode``.
    """
    parsed = F.from_json(c, f"array<{element_type}>")
    return F.when(c.isNull(), F.lit(None)).when(
        F.ltrim(c).startswith("["), parsed
    ).otherwise(F.array(c.try_cast(element_type)))


def fold_left(arr: Column, zero: Column, op) -> Column:
    """``op(...op(op(zero, a1), a2)..., an)``."""
    return F.aggregate(arr, zero, op)


def fold_right(arr: Column, zero: Column, op) -> Column:
    """``op(a1, op(a2, ... op(an, zero)))``: a left fold over the reversed array."""
    return F.aggregate(F.reverse(arr), zero, lambda acc, x: op(x, acc))


def array_features(arr: Column, factor: int = 2, threshold: int = 0) -> dict[str, Column]:
    """Map, filter, folds and a pairing of neighbours over an integer array."""
    return {
        "scaled": F.transform(arr, lambda x: x * factor),
        "above": F.filter(arr, lambda x: x > threshold),
        "total": fold_left(arr, F.lit(0).cast("bigint"), lambda acc, x: acc + x),
        "left_diff": fold_left(arr, F.lit(0).cast("bigint"), lambda acc, x: acc - x),
        "right_diff": fold_right(arr, F.lit(0).cast("bigint"), lambda x, acc: x - acc),
        "neighbours": F.arrays_zip(F.slice(arr, 1, F.greatest(F.size(arr) - 1, F.lit(0))),
                                   F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0)))),
    }


def map_features(m: Column, put: Mapping[str, str] | None = None, drop: Sequence[str] = (),
                 defaults: Mapping[str, str] | None = None) -> dict[str, Column]:
    """Look up with defaults, set and remove entries of a ``map<string,string>``."""
    out: dict[str, Column] = {}
    for key, default in (defaults or {}).items():
        out[f"get_{key}"] = F.coalesce(F.try_element_at(m, F.lit(key)), F.lit(default))
    dropped = set(drop) | set(put or {})
    kept = F.map_filter(m, lambda k, v: ~k.isin(list(dropped))) if dropped else m
    if put:
        kept = F.map_concat(kept, F.create_map(*[x for k, v in put.items() for x in (F.lit(k), F.lit(v))]))
    out["updated"] = kept
    out["keys"] = F.sort_array(F.map_keys(kept))
    return out
