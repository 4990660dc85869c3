"""Parsing of delimited lines held in a table of ``(file, position, line)`` rows.

Two parsers are offered, matching the two ways the consumption files are read:

- by position (:func:`split_fields`): every line, header included, is a record and field
  ``i`` takes the ``i``-th fixed name; quotes are plain characters;
- by header (:func:`parse_by_header`): line 1 of each file names the fields of the later
  lines, values follow CSV quoting, and files whose headers differ are aligned by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import count_quoted_fields, split_plain, strip_one_cr
from tessera.session import materialize

# The fixed 15-column layout of the energy-consumption files, in file order.
CONSO_COLUMNS = [
    "operateur", "annee", "filiere", "code_categorie_consommation",
    "libelle_categorie_consommation", "code_grand_secteur", "libelle_grand_secteur",
    "code_naf", "libelle_secteur_naf2", "conso", "pdl", "indqual",
    "nombre_mailles_secretisees", "code_region", "libelle_region",
]


def _parts(line: Column, sep: str) -> Column:
    return split_plain(strip_one_cr(line), sep)


def split_fields(df: DataFrame, names: Sequence[str] = CONSO_COLUMNS, line: str = "line",
                 sep: str = ";", keep: Sequence[str] = ()) -> DataFrame:
    """Name the fields of each line by position.

    One trailing carriage return is dropped, the line is split on ``sep`` with quotes as
    ordinary characters, extra fields are dropped and missing ones are NULL; empty fields
    stay empty strings. ``keep`` columns are carried in front.
    """
    parts = F.col("_parts")
    return (
        df.select(*keep, _parts(F.col(line), sep).alias("_parts"))
        .select(*keep, *[F.get(parts, i).alias(n) for i, n in enumerate(names)])
    )


def split_fields_strict(df: DataFrame, names: Sequence[str] = CONSO_COLUMNS, line: str = "line",
                        sep: str = ";", keep: Sequence[str] = ()) -> DataFrame:
    """As :func:`split_fields`, but refuse input where any line has too few fields.

    The check is one aggregate pass made before anything is returned or written, so a
    failing job writes nothing; the error names how many lines are short.
    """
    n_short = (
        df.select(F.size(_parts(F.col(line), sep)).alias("n"))
        .agg(F.count_if(F.col("n") < len(names)).alias("short"))
        .first()["short"]
    )
    if n_short:
        raise ValueError(f"{n_short} lines have fewer than {len(names)} fields")
    return split_fields(df, names, line, sep, keep)


def key_by(df: DataFrame, key: str) -> DataFrame:
    """Pair each record with its key: ``(key, record struct)``; one without the field has a NULL key."""
    return df.select(F.col(key).alias("key"), F.struct(*df.columns).alias("record"))


def header_names(lines: DataFrame, file: str = "source_file", pos: str = "line_no",
                 line: str = "line", sep: str = ";") -> DataFrame:
    """``(file, names)``: the header of each file (its line 1) split into column names.

    A file that was delivered twice has one header still.
    """
    return lines.filter(F.col(pos) == 1).groupBy(F.col(file)).agg(F.min(line).alias("_header")).select(
        file, _parts(F.col("_header"), sep).alias("_names")
    )


def discover_header_columns(headers: DataFrame, first: Sequence[str] = ()) -> list[str]:
    """Every column name used by any header, for the aligned output schema.

    Only the distinct header layouts reach the driver, so the cost is bounded by the
    number of schema variants, not by files or rows. Names outside ``first`` come first,
    sorted, then the names of ``first`` that occur, in that order.
    """
    names = {
        n
        for row in headers.select(F.array_distinct("_names").alias("n")).distinct().collect()
        for n in row["n"]
    }
    names.discard("")
    extras = sorted(n for n in names if n not in set(first))
    return extras + [n for n in first if n in names]


def named_fields(records: DataFrame, width: int, columns: Sequence[str], keep: Sequence[str], sep: str = ";",
                 quote: str = '"', escape: str = "\\") -> DataFrame:
    """``keep`` and the fields called ``columns`` of every delimited text in column ``_line``, whose
    fields have the up to ``width`` names of the array ``_names``.

    Missing and empty fields are NULL and those beyond the names are dropped. Of equal names the
    first counts. A line is parsed once, however many fields are wanted.
    """
    schema = ", ".join(f"c{i} string" for i in range(width + 1))
    parsed = records.select(*keep, "_names", F.from_csv("_line", schema, {
        "sep": sep, "quote": quote, "escape": escape, "mode": "PERMISSIVE"}).alias("_v"))
    values = F.array(*[F.col(f"_v.c{i}") for i in range(width + 1)])
    place = lambda name: F.array_position(F.col("_names"), F.lit(name)).cast("int") - 1
    return parsed.select(*keep, *[F.get(values, place(c)).alias(c) for c in columns])


def parse_by_header(lines: DataFrame, columns: Sequence[str] | None = None,
                    file: str = "source_file", pos: str = "line_no", line: str = "line",
                    sep: str = ";", quote: str = '"', escape: str = "\\",
                    standard: Sequence[str] = CONSO_COLUMNS) -> DataFrame:
    """Read each file's records by its own header and align all files by column name.

    Line 1 of each file is the header; every later non-empty line (after one trailing
    carriage return is dropped) is a record split on ``sep`` with CSV quoting. Field
    ``i`` takes header name ``i``; fields beyond the header are dropped; missing and empty
    fields are NULL; other values keep blanks, case and Unicode form. Output: ``file``,
    ``pos`` and one column per name in ``columns`` (discovered from the headers when not
    given), NULL where a file's header lacks the name.

    Plan: the per-file headers are a small side (one row per file) joined to the records
    on the file name. They are read once into a small table, so Spark knows its size and
    broadcasts it, or else shuffles and splits the partitions of oversized files.
    """
    headers = materialize(lines.sparkSession, header_names(lines, file, pos, line, sep), "headers")
    if columns is None:
        columns = discover_header_columns(headers, standard)
    layouts = headers.select(F.size("_names").alias("w")).agg(F.max("w")).first()[0] or 0
    records = lines.filter(F.col(pos) > 1).select(
        F.col(file), F.col(pos), strip_one_cr(F.col(line)).alias("_line")
    ).filter(F.col("_line") != "")
    return named_fields(records.join(headers, file, "inner"), max(int(layouts), 1), columns, [file, pos], sep, quote, escape)


def parse_report(lines: DataFrame, file: str = "source_file", pos: str = "line_no",
                 line: str = "line", sep: str = ";") -> DataFrame:
    """Per file: header width and counts of blank, short, long and well-formed lines.

    Fields are counted with ``sep`` inside double quotes not separating. The plan avoids
    joining every line to its header: lines are first reduced to a histogram of
    ``(file, field count)`` with map-side partial aggregation (a hot file costs nothing
    extra), then each small histogram is compared with its file's header width.
    """
    text = strip_one_cr(F.col(line))
    is_header = F.col(pos) == 1
    kind = (F.when(is_header, F.lit("h"))
            .when(text == "", F.lit("b"))
            .otherwise(F.lit("d")))
    n = F.when(is_header, F.size(split_plain(text, sep))).when(text == "", F.lit(0)) \
        .otherwise(count_quoted_fields(text, sep))
    hist = (lines.select(F.col(file), kind.alias("kind"), n.alias("n"))
            .groupBy(file, "kind", "n").agg(F.count(F.lit(1)).alias("c")))
    hdr = F.max(F.when(F.col("kind") == "h", F.col("n"))).over(Window.partitionBy(file))
    data = F.col("kind") == "d"
    return (
        hist.withColumn("w", hdr)
        .groupBy(file)
        .agg(
            F.max("w").cast("int").alias("n_header_cols"),
            F.sum("c").alias("n_lines"),
            F.sum(F.when(F.col("kind") == "b", F.col("c")).otherwise(0)).alias("n_blank"),
            F.sum(F.when(data & (F.col("n") < F.col("w")), F.col("c")).otherwise(0)).alias("n_short"),
            F.sum(F.when(data & (F.col("n") > F.col("w")), F.col("c")).otherwise(0)).alias("n_long"),
            F.sum(F.when(data & (F.col("n") == F.col("w")), F.col("c")).otherwise(0)).alias("n_ok"),
        )
    )
