"""Shards that follow a Hilbert curve through the documents' metadata.

Each metadata dimension is quantised to a few bits and the cell's index on the
Hilbert curve orders the rows. Cutting that order into runs of equal length
gives shards whose rows are close in all dimensions at once, so a filter on
any of them skips most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits per dimension; three dimensions give 4096 cells.
BITS = 4
#: Pieces of one cell that are ordered apart, so that a cell with very many rows spreads over tasks.
SLICES = 64


def text_code(column: str | Column) -> Column:
    """Cell coordinate of a categorical column; a null counts as empty text."""
    value = F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))
    return (F.crc32(value.cast("binary")) % 2**BITS).cast("int")


def number_code(rows: DataFrame, column: str) -> Column:
    """Cell coordinate of a numeric column: the sixteenth of the rows that its value falls in."""
    shares = [k / 2**BITS for k in range(1, 2**BITS)]
    cuts = rows.agg(F.percentile_approx(column, shares)).first()[0] or []
    return sum(((F.col(column) > cut).cast("int") for cut in cuts), F.lit(0))


def hilbert_index(coordinates: list[Column]) -> Column:
    """Index on the Hilbert curve of a cell given by integer coordinates below 2**BITS.

    Skilling's transform: undo the rotations from the highest bit down, Gray
    encode across dimensions, then interleave the bits.
    """
    n = len(coordinates)
    steps = F.array(*[F.struct(F.lit(2**bit).alias("bit"), F.lit(k).alias("axis")) for bit in range(BITS - 1, 0, -1) for k in range(n)])

    def turned(x: Column, step: Column) -> Column:
        first, own, low = x[0], F.get(x, step["axis"]), step["bit"] - 1
        is_set = own.bitwiseAND(step["bit"]) != 0
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        return F.transform(
            x,
            lambda value, axis: F.when(axis == 0, value.bitwiseXOR(F.when(is_set, low).otherwise(swap)))
            .when((axis == step["axis"]) & ~is_set, value.bitwiseXOR(swap))
            .otherwise(value),
        )

    def interleaved(x: Column) -> Column:
        gray = [x[0]]
        for k in range(1, n):
            gray.append(gray[-1].bitwiseXOR(x[k]))
        flip = F.lit(0)
        for bit in range(1, BITS):
            flip = flip.bitwiseXOR(F.when(gray[-1].bitwiseAND(F.lit(2**bit)) != 0, 2**bit - 1).otherwise(0))
        bits = [
            F.shiftleft(F.shiftright(axis.bitwiseXOR(flip), bit).bitwiseAND(F.lit(1)), bit * n + n - 1 - k)
            for k, axis in enumerate(gray)
            for bit in range(BITS)
        ]
        return sum(bits[1:], bits[0])

    unrotated = F.aggregate(steps, F.array(*coordinates), turned)
    return F.transform(F.array(unrotated), interleaved)[0]


def assign_shards(rows: DataFrame, key: str, dimensions: dict[str, Column], n_shards: int) -> DataFrame:
    """Give every row a ``shard`` from 0 to ``n_shards - 1`` and a gapless ``slot`` in it.

    ``key`` identifies the rows and orders them within a cell; ``dimensions``
    maps names to coordinates below 2**BITS. Shards differ by at most one row.
    All columns are returned with ``curve_index``, ``shard`` and ``slot``,
    which replace input columns of those names. Null keys come first.
    """
    kept = [c for c in rows.columns if c not in ("curve_index", "shard", "slot")]
    packed = rows.select(
        F.struct(*kept).alias("row"),
        F.pmod(F.xxhash64(key), F.lit(SLICES)).cast("int").alias("slice"),
        hilbert_index(list(dimensions.values())).alias("curve_index"),
    )

    slices = packed.groupBy("curve_index", "slice").agg(F.count("*").alias("n"))
    cells = slices.groupBy("curve_index").agg(F.sum("n").alias("in_cell"))
    along = Window.orderBy("curve_index").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before_cell = F.sum("in_cell").over(Window.orderBy("curve_index")) - F.col("in_cell")
    cells = cells.select("curve_index", before_cell.alias("before_cell"), F.sum("in_cell").over(along).alias("total"))
    in_cell = Window.partitionBy("curve_index").orderBy("slice")
    starts = slices.join(cells, "curve_index").select(
        "curve_index", "slice", "total", (F.col("before_cell") + F.sum("n").over(in_cell) - F.col("n")).alias("start")
    )

    rank = F.row_number().over(Window.partitionBy("curve_index", "slice").orderBy(f"row.{key}")) - 1
    placed = packed.withColumn("rank", rank).join(starts, ["curve_index", "slice"]).withColumn("position", F.col("start") + F.col("rank"))
    shard = F.expr(f"position * {n_shards} div total")
    first_row = F.expr(f"(shard * total + {n_shards - 1}) div {n_shards}")
    return (
        placed.withColumn("shard", shard)
        .withColumn("slot", F.col("position") - first_row)
        .select("row.*", "curve_index", F.col("shard").cast("int").alias("shard"), "slot")
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write one folder per shard, for readers that skip files by their statistics.

    Each file holds up to ``rows_per_file`` rows that follow each other along
    the curve, so a large shard is written by many tasks. Tables without rows
    give a folder without shards.
    """
    stretch = F.expr(f"slot div {rows_per_file}")
    ordered = sharded.repartition("shard", stretch).sortWithinPartitions("shard", "slot")
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)
