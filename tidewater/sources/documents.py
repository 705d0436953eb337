"""Exported JSON documents to typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _narrow_schema(paths: list[tuple[str, T.DataType]]) -> T.StructType:
    """A nested schema holding exactly the requested leaf paths."""
    tree: dict = {}
    for path, typ in paths:
        node = tree
        parts = path.split(".")
        for p in parts[:-1]:
            node = node.setdefault(p, {})
        node[parts[-1]] = typ

    def build(node: dict) -> T.StructType:
        return T.StructType([
            T.StructField(k, build(v) if isinstance(v, dict) else v) for k, v in node.items()
        ])

    return build(tree)


def _leaf(root: Column, path: str) -> Column:
    c = root
    for p in path.split("."):
        c = c.getField(p)
    return c


def scan_documents(docs: DataFrame, fields: dict[str, str], column: str = "json") -> DataFrame:
    """Typed columns from JSON documents held as text.

    ``fields`` maps an output column to ``"path:type"`` (for example
    ``{"version": "@version:string"}``); keys such as ``@version`` are taken
    literally. Each document is parsed once against a schema holding only
    the requested paths, so other keys cost nothing. Undecodable documents
    give nulls rather than failing the job.
    """
    specs = []
    for out, spec in fields.items():
        path, typ = spec.rsplit(":", 1)
        specs.append((out, path, T.DataType.fromDDL(typ)))
    schema = _narrow_schema([(p, t) for _, p, t in specs])
    parsed = F.from_json(F.col(column), schema, {"mode": "PERMISSIVE"})
    keep = [c for c in docs.columns if c != column]
    return docs.withColumn("_doc", parsed).select(*keep, *[_leaf(F.col("_doc"), p).alias(o) for o, p, _ in specs])
