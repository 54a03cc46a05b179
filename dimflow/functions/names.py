"""Lower-underscore to lower-camel names, for column names and for name values in a column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def snake_to_camel_name(name: str) -> str:
    """'source_table' → 'sourceTable': lower-case, then each '_' followed by a character is
    removed and that character upper-cased; a final '_' stays."""
    out = []
    pending = False
    for ch in name.lower():
        if pending:
            out.append(ch.upper())
            pending = False
        elif ch == "_":
            pending = True
        else:
            out.append(ch)
    if pending:
        out.append("_")
    return "".join(out)


def snake_to_camel(name) -> Column:
    """Column form of :func:`snake_to_camel_name`, evaluated in the JVM with a fold over the
    characters."""
    col = F.col(name) if isinstance(name, str) else name
    chars = F.split(F.lower(col), "")
    init = F.struct(F.lit("").alias("o"), F.lit(False).alias("u"))

    def step(acc, ch):
        return (F.when(acc["u"], F.struct(F.concat(acc["o"], F.upper(ch)).alias("o"),
                                          F.lit(False).alias("u")))
                .when(ch == "_", F.struct(acc["o"].alias("o"), F.lit(True).alias("u")))
                .otherwise(F.struct(F.concat(acc["o"], ch).alias("o"), F.lit(False).alias("u"))))

    def finish(acc):
        return F.when(acc["u"], F.concat(acc["o"], F.lit("_"))).otherwise(acc["o"])

    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.aggregate(chars, init, step, finish))


def rename_to_camel(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` from lower-underscore to lower-camel."""
    return df.toDF(*[snake_to_camel_name(c) for c in df.columns])
