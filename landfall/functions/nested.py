"""Nested values: first elements, fields of array elements, joins, and struct flattening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def first_element(arr: Column) -> Column:
    """The first of ranked candidates; null for an empty or missing array (never an error)."""
    return F.get(arr, 0)


def count_elements(arr: Column) -> Column:
    """Number of elements; 0 for a missing array (never -1, whatever the session's settings)."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def pluck(arr: Column, field: str, element_type: T.DataType = T.StringType()) -> Column:
    """One field of every element, in order; a missing array gives an empty array."""
    return F.coalesce(
        F.transform(arr, lambda x: x[field]), F.array().cast(T.ArrayType(element_type))
    )


def join_values(arr: Column, sep: str = ", ") -> Column:
    """Values joined in order with repeats kept; an empty array gives ''."""
    return F.array_join(arr, sep)


def compose_lookup_key(*parts: Column | str, sep: str = ", ") -> Column:
    """Lookup key text such as ``'Berlin, DE'``."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws(sep, *cols)


def flatten_struct(df: DataFrame, col: str, sep: str = "_", skip: tuple[str, ...] = ()) -> DataFrame:
    """Replace struct column ``col`` by one column per scalar leaf, named ``parent_child``.

    Top-level scalars keep their names, nested objects are flattened recursively, and
    arrays are left out. Raises if two leaves would get the same name.
    """
    schema = df.schema[col].dataType
    assert isinstance(schema, T.StructType)
    out: list[Column] = []
    names: set[str] = set()

    def walk(st: T.StructType, path: list[str]) -> None:
        for f in st.fields:
            if f.name in skip:
                continue
            p = path + [f.name]
            if isinstance(f.dataType, T.StructType):
                walk(f.dataType, p)
            elif isinstance(f.dataType, (T.ArrayType, T.MapType)):
                continue
            else:
                name = sep.join(p)
                if name in names:
                    raise ValueError(f"flattened name collision: {name}")
                names.add(name)
                ref = F.col(col)
                for part in p:
                    ref = ref[part]
                out.append(ref.alias(name))

    walk(schema, [])
    others = [F.col(c) for c in df.columns if c != col]
    return df.select(*others, *out)
