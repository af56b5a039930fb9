"""TriG documents to quads, one document per row, read in parallel.

A document cannot be split, as prefixes, base IRIs and nesting carry on from its top.  One task
therefore walks each document and returns its statements as written; Spark columns then
resolve IRIs and prefixed names, decode escapes and name blank nodes.  A document that does not
parse gives a single row with ``ok = false`` and no quad, which is what the quarantine reads.
Blank nodes are named ``_:d<doc_id>_<label>``, so equal labels in different documents stay different nodes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import kgcube.sources.trig_grammar as trig_grammar
from kgcube.functions.trig_terms import names_in_force, stands_for, term_iris
from kgcube.schema import QUAD_COLUMNS
from kgcube.sources.trig_grammar import TrigSyntaxError, read_document

# Ship the grammar to Python workers with the task itself, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(trig_grammar)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 20000
_SECTION = ("doc_id bigint, error string, declared array<struct<prefix: string, iri: string>>, "
            "written array<struct<text: string, lang: string, datatype: string>>, at array<struct<s: int, p: int, o: int, g: int>>")


def _texts(*names: str) -> pa.DataType:
    return pa.list_(pa.struct([(name, pa.string()) for name in names]))


def _numbered(statements: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """The different terms ``(text, lang, datatype)`` of statements, and each statement as the places of its terms."""
    places: dict[tuple, int] = {}
    place = lambda text, lang=None, datatype=None: places.setdefault((text, lang, datatype), len(places))
    at = [(place(s), place(p), place(o, lang, datatype), place(g)) for s, p, o, g, lang, datatype in statements]
    return list(places), at


def _sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = pa.list_(pa.struct([(name, pa.int32()) for name in "spog"]))
    types = [pa.int64(), pa.string(), _texts("prefix", "iri"), _texts("text", "lang", "datatype"), places]
    rows, n_written = [], 0

    def batch() -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 5
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, types)],
                               ["doc_id", "error", "declared", "written", "at"])

    for documents in batches:
        for doc_id, body in zip(*documents.columns):
            try:
                found = read_document(body.as_py() or "")
            except TrigSyntaxError as error:
                found = []
                rows.append((doc_id.as_py(), str(error), None, None, None))
            for declared, statements in found:
                for start in range(0, len(statements), _ROWS_PER_BATCH):
                    rows.append((doc_id.as_py(), None, declared, *_numbered(statements[start:start + _ROWS_PER_BATCH])))
                    n_written += len(rows[-1][4])
                    if n_written >= _ROWS_PER_BATCH:
                        yield batch()
                        rows, n_written = [], 0
    yield batch()


def parse_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, ok, error, s, p, o, g, o_kind, datatype, lang)`` for a column of documents."""
    sections = docs.select(F.col("doc_id").cast("bigint"), "body").mapInArrow(_sections, _SECTION)
    # Names and terms are worked out in steps of their own: once for a section and once for each of its different
    # terms.  Statements only pick theirs.
    sections = sections.withColumn("names", names_in_force(F.col("declared")))
    sections = sections.withColumn("iris", term_iris(F.col("written"), F.col("names"), F.col("doc_id")))
    sections = sections.select("doc_id", "error", stands_for(F.col("written"), F.col("iris")).alias("terms"), "at")
    statements = sections.select("doc_id", "error", "terms", F.explode_outer("at").alias("at"))
    term = lambda part: F.col("terms")[F.col(f"at.{part}")]
    return statements.select(
        "doc_id", F.col("error").isNull().alias("ok"), "error", *[term(part)["value"].alias(part) for part in "spog"],
        *[term("o")[name].alias(name) for name in ("o_kind", "datatype", "lang")])


def parsed_quads(parsed: DataFrame) -> DataFrame:
    """One row per distinct quad over all documents that parsed."""
    return parsed.filter(F.col("ok")).select(*QUAD_COLUMNS).distinct()


def failed_documents(parsed: DataFrame, docs: DataFrame) -> DataFrame:
    """``(doc_id, path)`` of the documents that did not parse."""
    failed = parsed.filter(~F.col("ok")).select("doc_id")
    return docs.select("doc_id", "path").join(failed, "doc_id", "left_semi")


def unparsable_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, path)`` of the documents that do not parse; no statement leaves the tasks."""
    def failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed = []
            for body in batch["body"]:
                try:
                    read_document(body.as_py() or "")
                    failed.append(False)
                except TrigSyntaxError:
                    failed.append(True)
            yield batch.select(["doc_id", "path"]).filter(pa.array(failed, pa.bool_()))

    return docs.select(F.col("doc_id").cast("bigint"), "path", "body").mapInArrow(failures, "doc_id bigint, path string")


def read_trig_files(spark, path: str) -> DataFrame:
    """``(doc_id, path, body)`` from TriG files, one row per file (files are not split)."""
    raw = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("path"), F.col("value").alias("body")
    )
    return raw.select(F.xxhash64("path").alias("doc_id"), "path", "body")
