"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Every batch of changes is tokenized once and summed to a few rows before anything is
shuffled.  The rows go to a folder named after the batch, so a batch that is sent
again changes nothing.  Totals are the sum over all batches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.bpe import codec

KEYS = ("source", "lang", "tokenizer")
SCHEMA = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def count_changes(changes: DataFrame, path: str, tokenizer: str) -> DataFrame:
    """Sum signed changes (``sign, source, lang, text``) to one row for each source and language.

    ``sign`` is 1 for a text that was added and -1 for one that went; a revised text
    has a row of each.  A null text counts as a document without tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
        for batch in batches:
            for sign, source, lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total = sums[source, lang]
                total[0] += sign
                total[1] += sign * len(codec(path).encode(text or ""))
        if sums:
            columns = [*zip(*sums, strict=True), [tokenizer] * len(sums), *zip(*sums.values(), strict=True)]
            kinds = (pa.string(),) * 3 + (pa.int64(),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(columns, kinds, strict=True)],
                                             names=[*KEYS, "documents", "tokens"])

    return changes.select(F.col("sign").cast("int"), F.col("source").cast("string"), F.col("lang").cast("string"),
                          "text").mapInArrow(run, SCHEMA).groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def _committed(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def apply_batch(rollup: str, batch: str, changes: DataFrame, path: str, tokenizer: str) -> bool:
    """Add a batch of changes to the table at ``rollup``; False if that batch is there already.

    A batch counts once Spark has committed its folder.  One that was broken off is
    written anew.
    """
    folder = f"{rollup}/batch={batch}"
    if _committed(changes.sparkSession, folder):
        return False
    count_changes(changes, path, tokenizer).write.mode("overwrite").parquet(folder)
    return True


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Current documents and tokens by source, language and tokenizer; groups without documents are left out."""
    return spark.read.schema(SCHEMA).parquet(f"{rollup}/batch=*").groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents <> 0")
