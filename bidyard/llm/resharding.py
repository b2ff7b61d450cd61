"""Change a corpus's shard count or capacities, rewriting only the files with rows that move to another shard.

A shard is a list of Parquet files tracked in a manifest. A minimum-cost flow plans the transfers, which split each
source shard into blocks of consecutive rows. Each block is written to its target shard by the task that reads it, so
no text is shuffled. Existing files are never modified or deleted, so the corpus stays intact if the job is stopped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from bidyard.functions.formulas import aliased_columns
from bidyard.llm.storage import workspace
from bidyard.llm.transfers import Transfer, plan_transfers
from bidyard.operators.joins import Lookup, join_lookups
from bidyard.operators.ranking import with_partitioned_running_total
from bidyard.runtime import create_local_dataframe, shuffle_partitions
from bidyard.sources.tables import next_version_path, publish, read_table

# Row size is the UTF-8 byte length of the text plus 16 bytes for its id and length.
ROW_SIZE = "coalesce(octet_length(row.text), 0) + 16L"
_MANIFEST_SCHEMA = "path string, shard int, first_slot long"
_TARGET_SHARD_COLUMN = "bidyard_shard"


class ShardFile(NamedTuple):
    """Manifest entry: a file URI, its shard, and the slot (row position within the shard) of its first row."""

    path: str
    shard: int
    first_slot: int


@dataclass(frozen=True)
class Shards:
    """A sharded corpus. The manifest has one entry per file, like Spark's file index for a table."""

    spark: SparkSession
    schema: StructType
    manifest: tuple[ShardFile, ...]

    @classmethod
    def of_files(cls, df: DataFrame) -> Shards:
        """Create one shard per non-empty file of a Parquet table, ordered by path."""
        manifest = (
            ShardFile(path, shard, 0)
            for shard, path in enumerate(_count_rows_per_file(df))
        )
        return cls(df.sparkSession, df.schema, tuple(manifest))

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> Shards:
        """Load the shards published to ``base_dir`` by the last successful ``reshard``."""
        manifest_df = read_table(
            spark, f"{base_dir}/manifest", "the manifest of shards"
        )
        manifest = (
            ShardFile(*entry)
            for entry in manifest_df.drop("row")
            .orderBy("shard", "first_slot")
            .collect()
        )
        return cls(spark, manifest_df.schema["row"].dataType, tuple(manifest))

    def save(self, base_dir: str) -> None:
        """Publish the manifest, with an all-null ``row`` column that preserves the document schema."""
        manifest_df = create_local_dataframe(
            self.spark, self.manifest, _MANIFEST_SCHEMA
        )
        publish(
            manifest_df.withColumn("row", lit(None).cast(self.schema)).coalesce(1),
            f"{base_dir}/manifest",
        )

    def read(self, files: Sequence[ShardFile] | None = None) -> DataFrame:
        """Read ``files``, or every file in the manifest by default.

        Returns ``path``, ``shard``, ``slot`` (contiguous from 0) and the full document as ``row``.
        """
        selected_files = self.manifest if files is None else files
        df = self.spark.read.schema(self.schema).parquet(
            *(unquote(file.path) for file in selected_files)
        )
        metadata = df.metadataColumn("_metadata")
        rows = df.select(
            metadata.file_path.alias("path"),
            metadata.row_index.alias("place"),
            struct("*").alias("row"),
        )
        manifest_lookup = Lookup.store(
            create_local_dataframe(self.spark, selected_files, _MANIFEST_SCHEMA),
            ["path"],
        )
        return join_lookups(rows, manifest_lookup, row_id="place").select(
            "path", "shard", *aliased_columns(slot="first_slot + place"), "row"
        )


def reshard(
    shards: Shards,
    capacities: int | Mapping[int, int],
    base_dir: str,
    zones: Mapping[int, str] | None = None,
) -> Shards:
    """Redistribute ``shards`` while minimising the bytes moved, and publish the result to ``base_dir``.

    ``capacities`` is either the byte capacity of each target shard or a number of equally sized shards. A row is
    assigned to the block containing its middle byte, so a shard can deviate from its planned size by half a row at
    each block boundary. Transfers between shards in the same zone, as given by ``zones``, are preferred.

    Every row is preserved intact with all its columns, including duplicates, rows without an id, and texts larger
    than a shard, which leave other shards empty. Null text is sized as empty. An empty corpus gives an empty manifest.
    """
    with workspace(shards.spark) as scratch:
        row_sizes = scratch.store(
            shards.read().select(
                "path", "shard", "slot", *aliased_columns(size=ROW_SIZE)
            )
        )
        shard_sizes = dict(
            sorted(row_sizes.groupBy("shard").agg(F.sum("size")).collect())
        )
        if isinstance(capacities, int):
            capacities = equal_capacities(sum(shard_sizes.values()), capacities)
        blocks = _transfers_to_slot_ranges(
            row_sizes, plan_transfers(shard_sizes, capacities, zones)
        )
    affected_paths = {
        row.path
        for row in blocks.table.filter("new_shard != old_shard")
        .select("path")
        .distinct()
        .collect()
    }
    unchanged_files = [
        file for file in shards.manifest if file.path not in affected_paths
    ]
    output_path = _rewrite_files(
        shards,
        [file for file in shards.manifest if file.path in affected_paths],
        blocks,
        base_dir,
    )

    shard_by_path = {file.path: file.shard for file in unchanged_files}
    reader = shards.spark.read.schema(shards.schema).option(
        "recursiveFileLookup", "true"
    )
    row_counts = _count_rows_per_file(
        reader.parquet(*map(unquote, shard_by_path), output_path)
    )
    shard_by_path |= {
        path: int(path.split("/")[-2].rpartition("=")[2])
        for path in row_counts
        if path not in shard_by_path
    }
    manifest, next_slot = [], Counter()
    for path, shard in sorted(shard_by_path.items(), key=lambda entry: entry[1]):
        manifest.append(ShardFile(path, shard, next_slot[shard]))
        next_slot[shard] += row_counts[path]
    result = Shards(shards.spark, shards.schema, tuple(manifest))
    result.save(base_dir)
    return result


def equal_capacities(total_bytes: int, n_shards: int) -> dict[int, int]:
    """Split ``total_bytes`` into shard capacities that differ by at most one byte."""
    return {
        shard: total_bytes // n_shards + (shard < total_bytes % n_shards)
        for shard in range(n_shards)
    }


def _transfers_to_slot_ranges(
    row_sizes: DataFrame, transfers: Sequence[Transfer]
) -> Lookup:
    """Convert byte transfers to slot ranges for each file."""
    spark = row_sizes.sparkSession
    byte_ranges = []
    for old_shard, shard_transfers in groupby(
        transfers, key=lambda transfer: transfer.old_shard
    ):
        start = 0
        for transfer in shard_transfers:
            byte_ranges.append(
                (old_shard, transfer.new_shard, start, start := start + transfer.size)
            )
    ranges_df = create_local_dataframe(
        spark, byte_ranges, "shard int, new_shard int, first_byte long, end_byte long"
    )
    end_offsets = with_partitioned_running_total(
        row_sizes, "end", "size", ["slot"], ["shard"], shuffle_partitions(spark)
    )
    joined = join_lookups(
        end_offsets, Lookup.store(ranges_df, ["shard"]), row_id="slot"
    )
    assigned = joined.filter(
        "end - size DIV 2 >= first_byte AND end - size DIV 2 < end_byte"
    )
    blocks = assigned.groupBy(
        "path", *aliased_columns(old_shard="shard"), "new_shard", "first_byte"
    )
    return Lookup.store(
        blocks.agg(*aliased_columns(from_slot="min(slot)", to_slot="max(slot)")),
        ["path"],
    )


def _rewrite_files(
    shards: Shards, affected_files: Sequence[ShardFile], blocks: Lookup, base_dir: str
) -> str:
    """Rewrite the blocks of ``affected_files``, partitioned by target shard, and return the output path."""
    partition_column = _TARGET_SHARD_COLUMN
    while partition_column in map(str.lower, shards.schema.names):
        partition_column += "_"
    rows = join_lookups(shards.read(affected_files), blocks, row_id="slot").filter(
        "slot BETWEEN from_slot AND to_slot"
    )
    output_path = next_version_path(shards.spark, f"{base_dir}/files")
    rows.select("row.*", col("new_shard").alias(partition_column)).write.partitionBy(
        partition_column
    ).parquet(output_path)
    return output_path


def _count_rows_per_file(df: DataFrame) -> dict[str, int]:
    paths = df.select(df.metadataColumn("_metadata").file_path.alias("path"))
    return dict(sorted(paths.groupBy("path").count().collect()))
