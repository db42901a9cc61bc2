"""The format of an answer without its content: which fields a JSON answer has, and which elements and labels a page has."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from dirharvest.functions.html import elements, parse_page, text_of


def _no_json(constant: str):
    raise ValueError(f"{constant} is no JSON value")


def json_items(document) -> set[str]:
    """Path and type of every value, as in ``$[].Codigo:number``."""
    items, left = set(), [("$", document)]
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            kind = "object"
            left += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            kind = "array"
            left += [(f"{path}[]", inner) for inner in value]
        else:
            kind = ("null" if value is None else "boolean" if isinstance(value, bool) else "string" if isinstance(value, str) else "number")
        items.add(f"{path}:{kind}")
    return items


def page_items(body: str) -> set[str]:
    """Every start tag with its id and class, as in ``h3#imovelNome``, and the text of every ``dt``, as in ``dt=Fax``."""
    items = set()
    for element in elements(parse_page(body)):
        marks = [(sign, element.attrs.get(name)) for sign, name in (("#", "id"), (".", "class"))]
        items.add(element.tag + "".join(sign + value for sign, value in marks if value))
        if element.tag == "dt":
            items.add(f"dt={text_of(element).strip()}")
    return items


def answer_items(body: str) -> list[str]:
    try:
        return sorted(json_items(json.loads(body, parse_constant=_no_json)))
    except (ValueError, RecursionError):
        return sorted(page_items(body))


def read_formats(rows: DataFrame, body: str = "body") -> DataFrame:
    """``rows`` with the ``items`` of each answer in place of its ``body``."""
    keep = [f for f in rows.schema.fields if f.name != body]
    names = [f.name for f in keep]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = pa.array([answer_items(text.as_py()) for text in batch.column(body)], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), items], names=[*names, "items"])

    return rows.mapInArrow(read, StructType([*keep, StructField("items", ArrayType(StringType()))]))
