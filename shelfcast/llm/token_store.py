"""Read and write token ids as ORC, sorted by ascending document id.

A store is a directory containing ``ids/``, the ORC data files, and ``shards/``, each file's start offset in the
global token stream. Ids are run-length encoded integers. Each stripe can be read by a separate task, and the row
index and Bloom filter on ``doc_id`` let readers skip stripes and row groups that don't contain a given document.
"""

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from shelfcast.llm.arrays import flatten
from shelfcast.llm.documents import to_utf8_bytes
from shelfcast.llm.tasks import Batches, iter_chunks, map_batches
from shelfcast.llm.vocabularies import ID, JsonTokenizer
from shelfcast.sources.location import Location

IDS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
SHARDS_SCHEMA = "shard int, shard_start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC settings that control the granularity of read splits and data skipping."""

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        """Return the layout as options for Spark's ORC writer."""
        return {
            "compression": self.compression,
            # This format version uses RLEv2 integer encoding.
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            # Each row holds a whole document, so the writer must check the stripe size frequently.
            "orc.rows.between.memory.checks": "100",
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_token_store(
    documents: DataFrame,
    store_dir: Location,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Encode each text in full with a ``.json`` tokenizer, append ``end_id`` and write the ids to a new directory.

    All rows are written, including duplicates. A null or empty text is encoded as just ``end_id``. Null document ids
    sort first, and ties are broken by a hash of the text. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(JsonTokenizer(tokenizer_path))

    def encode_shard(batches: Batches) -> Batches:
        tokens_written = 0
        for chunk in iter_chunks(batches):
            ids, offsets = flatten(tokenizer.value.encode(chunk["text"]), ID)
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            id_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
            columns = [
                chunk["doc_id"],
                chunk["shard"],
                tokens_written + offsets[:-1],
                np.diff(offsets),
                id_lists,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "shard", "offset", "n_tokens", "ids"]
            )
            tokens_written += len(ids)

    # Sort before encoding: texts are smaller than their ids, and sampling for range bounds would encode them twice.
    texts = documents.select(col("doc_id").cast("long"), to_utf8_bytes()).withColumn(
        "tie", xxhash64("text")
    )
    shards = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    encoded = map_batches(
        shards.drop("tie").withColumn("shard", spark_partition_id()),
        encode_shard,
        IDS_SCHEMA,
    )
    encoded.write.options(**layout.options()).orc((store_dir / "ids").path)

    shard_sizes = (
        _read_token_ids(store_dir).groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    )
    # An unpartitioned window is safe here because there is only one row per file.
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        (store_dir / "shards").path
    )


def read_token_store(store_dir: Location) -> DataFrame:
    """Return ``doc_id``, ``start`` (the document's offset in the global token stream), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to ORC. ``shards/`` is written last, so an incomplete store can't be read.
    """
    if not (store_dir / "shards/_SUCCESS").exists():
        raise FileNotFoundError(f"{store_dir} holds no finished token store")
    shards = store_dir.spark.read.schema(SHARDS_SCHEMA).orc((store_dir / "shards").path)
    start = col("shard_start") + col("offset")
    return (
        _read_token_ids(store_dir)
        .join(shards, "shard")
        .select("doc_id", start.alias("start"), "n_tokens", "ids")
    )


def _read_token_ids(store_dir: Location) -> DataFrame:
    return store_dir.spark.read.schema(IDS_SCHEMA).orc((store_dir / "ids").path)
