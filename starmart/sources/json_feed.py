"""Loading JSON feed files into the landing tables.

Two binding modes, as a warehouse bulk load offers them:

- mapped: the column at position i takes the value at path i of a path mapping
  (``$['artist']``, ``$.a.b``, ``$[0]``); the mapping must list one path per column;
- auto: keys bind to the column names exactly (case-sensitive).

Spark's JSON reader drops data quietly for this feed (a quoted number read as an int
becomes null, and a second object on a line vanishes), so the loader reads text, parses
each record to a VARIANT, checks that it is exactly one JSON object, and casts every field
by explicit rules (``starmart.functions.values``). Text is then cut to its declared width,
or, in a strict load, an over-wide value fails the load.

All of this runs as column expressions on the executors; no record passes through Python.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import cut_to_bytes, over_width
from starmart.functions.values import cast_value, first_fault, value_fault
from starmart.schemas import STAGING_EVENTS, STAGING_SONGS, TableSpec

# Characters trimmed around a record before it is parsed.
RECORD_BLANKS = " \t\r\n"


class LoadError(Exception):
    """A load was refused before any job ran (for example, a bad path mapping)."""


def auto_paths(spec: TableSpec) -> list[str]:
    """Paths that bind keys to column names exactly."""
    return [f"$['{c}']" for c in spec.names]


def check_mapping(paths: Sequence[str], spec: TableSpec) -> list[str]:
    paths = list(paths)
    if len(paths) != len(spec.columns):
        raise LoadError(f"path mapping lists {len(paths)} paths for {len(spec.columns)} columns of {spec.name}")
    return paths


def mapping_from_table(mapping: DataFrame, spec: TableSpec = STAGING_EVENTS) -> list[str]:
    """Paths from a (column_no, json_path) table, in column order, checked against ``spec``.

    The mapping is configuration with one row per column of the table.
    """
    rows = mapping.select("column_no", "json_path").orderBy("column_no").collect()
    numbers = [r["column_no"] for r in rows]
    if numbers != list(range(1, len(rows) + 1)):
        raise LoadError(f"path mapping column numbers are not 1..n: {numbers}")
    return check_mapping([r["json_path"] for r in rows], spec)


def read_jsonpaths_file(spark: SparkSession, path: str, spec: TableSpec = STAGING_EVENTS) -> list[str]:
    """Paths from a mapping file of the form {"jsonpaths": ["$['a']", ...]}."""
    doc = spark.read.option("multiLine", "true").json(path).select("jsonpaths").limit(2).collect()
    if len(doc) != 1 or doc[0]["jsonpaths"] is None:
        raise LoadError(f"{path} is not a jsonpaths mapping file")
    return check_mapping(doc[0]["jsonpaths"], spec)


def read_lines(spark: SparkSession, prefix: str) -> DataFrame:
    """(path, line) for every line of every file below ``prefix``, at any depth."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(prefix)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    )


# Names of files that Spark's text reader unpacks.
PACKED = "(?i)[.](gz|bz2|deflate|snappy|lz4|zst)$"


def read_whole_files(spark: SparkSession, prefix: str) -> DataFrame:
    """(path, text) for every file below ``prefix``; for feeds of one object per file.

    The binary reader opens a small file several times faster than the text reader, which
    is used only for packed files.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    path, packed = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").rlike(PACKED)
    files = reader.format("binaryFile").load(prefix)
    plain = files.where(~packed).select(path, F.col("content").cast("string").alias("text"))
    if files.where(packed).select("length").isEmpty():
        return plain
    return plain.unionByName(reader.text(prefix, wholetext=True).where(packed).select(path, F.col("value").alias("text")))


def is_blank(text: Column) -> Column:
    return F.trim(text, F.lit(RECORD_BLANKS)) == F.lit("")


def parse_record(text: Column) -> tuple[Column, Column]:
    """(variant, fault): the parsed object, and why the text is not exactly one JSON object.

    ``try_parse_json`` accepts trailing text after the first value, so the text is also
    required to form a one-element JSON array when wrapped in brackets, and to start and
    end like an object. Two objects on one line fail that test.
    """
    t = F.trim(text, F.lit(RECORD_BLANKS))
    v = F.try_parse_json(t)
    one_value = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == F.lit(1)
    object_like = t.startswith("{") & t.endswith("}")
    ok = v.isNotNull() & F.coalesce(one_value, F.lit(False)) & object_like
    return v, F.when(~ok, F.lit("not exactly one JSON object"))


def fit_widths(df: DataFrame, spec: TableSpec, truncate: bool) -> DataFrame:
    """Cut text to declared widths, or fail on the first over-wide value (strict load)."""
    cols = []
    for c in df.columns:
        w = spec.widths.get(c)
        if w is None:
            cols.append(F.col(c))
        elif truncate:
            cols.append(cut_to_bytes(c, w).alias(c))
        else:
            msg = F.concat(F.lit(f"value of {c} is wider than {w} bytes: "), F.col(c))
            cols.append(F.when(over_width(c, w), F.raise_error(msg)).otherwise(F.col(c)).alias(c))
    return df.select(*cols)


def select_rows(df: DataFrame, keep: Column) -> DataFrame:
    """Rows of ``df`` where ``keep`` is true, evaluated after ``df``'s own projections.

    A plain filter on a parsed column would be pushed below the projection that parses the
    record, with the parse copied into the filter condition once per reference; a
    generator is a barrier the optimizer does not push through, so each record is parsed
    once. A kept row yields one element, a dropped row none.
    """
    one = F.when(keep, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return df.select("*", F.explode(one).alias("_keep")).drop("_keep")


def _fail_on_fault(df: DataFrame, fault: str = "_fault", where: str = "_path") -> DataFrame:
    """Keep every row, but fail the job on the first row that has a fault.

    The check is a generator over each row, which the optimizer never prunes, so it runs
    whenever the rows are produced, for example by the append that loads them.
    """
    msg = F.concat(F.lit("malformed record in "), F.col(where), F.lit(": "), F.col(fault))
    ok = F.when(F.col(fault).isNull(), F.lit(True)).otherwise(F.raise_error(msg).isNull())
    return select_rows(df, ok)


# Paths that name a key of the record itself.
TOP_KEY = re.compile(r"[$](?:[.]([A-Za-z_][A-Za-z0-9_]*)|\['([A-Za-z_][A-Za-z0-9_]*)'\])")


def _fields(record: Column, paths: Sequence[str], kind: str) -> tuple[Column, list[str]]:
    """The values at ``paths`` as a struct of ``kind`` ("variant" or "string"), and its field names.

    Different keys of the record itself are looked up in one pass over it.
    """
    keys = [m[1] or m[2] for m in map(TOP_KEY.fullmatch, paths) if m]
    if len({k.lower() for k in keys}) == len(paths):
        return F.try_variant_get(record, "$", f"struct<{', '.join(f'`{k}`: {kind}' for k in keys)}>"), keys
    names = [f"f{i}" for i in range(len(paths))]
    return F.struct(*(F.try_variant_get(record, p, kind).alias(n) for p, n in zip(paths, names))), names


def parse_lines(lines: DataFrame, spec: TableSpec, paths: Sequence[str], text: str = "line") -> DataFrame:
    """Parsed records with all of ``lines``' columns, ``spec``'s typed columns and ``_fault``.

    Five projections: parse each record once; look up all fields at once, as variants and as
    text; get their variant types; type the fields; then find the first fault from those columns.
    """
    v, parse_fault = parse_record(F.col(text))
    keep = list(lines.columns)
    parsed = lines.select(*keep, v.alias("_v"), parse_fault.alias("_pfault"))
    cells, names = _fields(F.col("_v"), paths, "variant")
    found = parsed.select(*keep, "_pfault", cells.alias("_cells"), _fields(F.col("_v"), paths, "string")[0].alias("_texts"))
    looked_up = found.select(
        *keep,
        "_pfault",
        *[F.schema_of_variant(F.col("_cells")[k]).alias(f"_k{i}") for i, k in enumerate(names)],
        *[F.col("_texts")[k].alias(f"_s{i}") for i, k in enumerate(names)],
    )
    kinds, texts = [F.col(f"_k{i}") for i in range(len(paths))], [F.col(f"_s{i}") for i in range(len(paths))]
    values = [cast_value(k, s, c.dtype).alias(c.name) for k, s, c in zip(kinds, texts, spec.columns)]
    typed = looked_up.select(*keep, "_pfault", *kinds, *texts, *values)
    faults = [value_fault(F.col(c.name), k, s, c.dtype, c.name) for k, s, c in zip(kinds, texts, spec.columns)]
    return typed.select(*keep, *spec.names, F.coalesce(F.col("_pfault"), first_fault(faults)).alias("_fault"))


def load_json_mapped(
    spark: SparkSession,
    prefix: str,
    paths: Sequence[str],
    spec: TableSpec = STAGING_EVENTS,
    truncate: bool = True,
) -> DataFrame:
    """Staged rows from line-delimited JSON files below ``prefix``, bound through ``paths``.

    Blank lines are skipped. Any malformed line or value fails the job that consumes the
    result; over-wide text is cut (``truncate``) or fails it.
    """
    paths = check_mapping(paths, spec)
    lines = read_lines(spark, prefix).where(~is_blank(F.col("line")))
    parsed = parse_lines(lines.withColumnRenamed("path", "_path"), spec, paths)
    checked = _fail_on_fault(parsed).select(*spec.names)
    return fit_widths(checked, spec, truncate)


def load_json_auto(
    spark: SparkSession,
    prefix: str,
    spec: TableSpec = STAGING_SONGS,
    truncate: bool = True,
    one_object_per_file: bool = True,
) -> DataFrame:
    """Staged rows from JSON files below ``prefix``, keys bound to column names.

    With ``one_object_per_file`` each file holds one object, possibly over several lines;
    otherwise each non-blank line is one object. Many small files are read by many tasks, so
    their rows are gathered into partitions of useful size.
    """
    if not one_object_per_file:
        return load_json_mapped(spark, prefix, auto_paths(spec), spec, truncate)
    files = read_whole_files(spark, prefix).withColumnRenamed("path", "_path")
    parsed = parse_lines(files, spec, auto_paths(spec), text="text")
    checked = _fail_on_fault(parsed).select(*spec.names)
    return fit_widths(checked, spec, truncate).hint("rebalance")
