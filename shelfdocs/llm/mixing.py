"""Mixing sources to target weights by pivotal rounding.

Each source has a target number of words, so each of its documents should be copied
``target / size of the source`` times, which is seldom a whole number. Pivotal rounding
takes two fractional copy counts at a time and moves mass between them at random, in such
a way that expectations hold, until one is whole; the other goes on. The sum never changes,
so a source's copies come out at their target up to one document. Documents meet in order
of size, so the words come out near theirs as well.

Documents are rounded in small blocks of one source and similar size. Each block leaves at
most one fractional document; those meet again in larger blocks, and so on up a tree.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfdocs.llm.tables import materialise, on_workers, unused

BLOCK_ROWS = 4096
FAN_IN = 64
WEIGHTS = (3, 1, 2)
_EPSILON = 1e-9


def word_count(text: Column) -> Column:
    """Number of words, none for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source; ``sizes`` has one row per source (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and divide ``share``
    times all words. None gets over ``most`` times its own size: what exceeds that goes to
    the others by weight. So every source gets ``least(most * size, weight * level)`` for one
    common level. A source is full at the level ``most * size / weight``; going through
    sources in that order, the level is what is left for those not yet full.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.select("source", "source_size", F.element_at(
        F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double").alias("weight"))
    weighed = weighed.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    later = by_level.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later))
    level = F.when(level * F.col("weight") <= F.col("cap"), level)
    return (weighed.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.coalesce(F.least("cap", F.col("weight") * F.col("level")), F.col("cap")).alias("target")))


def round_block(rows: pa.Table) -> pa.Table:
    """Round the fractional ``extra`` copies of a block; at most one row stays fractional."""
    rows = rows.sort_by([("size", "ascending"), ("doc_id", "ascending")])
    extra, draws = rows["extra"].to_pylist(), rows["draw"].to_pylist()
    held = None
    for i, p in enumerate(extra):
        if not _EPSILON < p < 1 - _EPSILON:
            extra[i] = float(round(p))
        elif held is None:
            held = i
        else:
            q = extra[held]
            total = p + q
            if total < 1:
                # One of the two gets everything, the other nothing.
                winner, loser = (held, i) if draws[i] * total < q else (i, held)
                extra[winner], extra[loser] = total, 0.0
                held = winner
            else:
                # One of the two becomes whole, the other keeps the rest.
                winner, loser = (held, i) if draws[i] * (2 - total) < 1 - p else (i, held)
                extra[winner], extra[loser] = 1.0, total - 1
                held = loser
            if not _EPSILON < extra[held] < 1 - _EPSILON:
                extra[held] = float(round(extra[held]))
                held = None
    return rows.set_column(rows.column_names.index("extra"), "extra", pa.array(extra, pa.float64()))


def _draw(seed: int, level: int) -> Column:
    """A number from 0 to 1 that depends on the document, the seed and the level alone."""
    steps = 1 << 40
    return F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(level)), F.lit(steps)) / F.lit(float(steps))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often to take each document so that every source meets its target.

    Returns ``doc_id, size, source_size, source, target, copies, taken`` with ``taken =
    copies * size``. Random draws depend on doc_id and ``seed`` alone, so reruns agree.
    Null and empty texts have size 0 and are never short of it. Rows alike in doc_id, source
    and size share one decision and each get a row. A null source is a source, last in order;
    a null doc_id is an id like others. An empty table gives an empty result.
    """
    rows = (on_workers(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
            .groupBy("doc_id", "source", "size").agg(F.count("*").alias("alike")))
    rows = materialise(rows, "sizes")
    # Sizes within a class differ by a tenth at most; classes with many rows are split further.
    grade = F.floor(F.log2(F.col("size") + 1) * 8).cast("int")
    rows = rows.withColumn("grade", grade)
    classes = rows.groupBy("source", "grade").agg(F.sum(F.col("size") * F.col("alike")).alias("words"),
                                                  F.count("*").alias("rows"))
    targets = source_targets(classes.groupBy("source").agg(F.sum("words").cast("long").alias("source_size")),
                             weights, share, most)
    # A row per source and size class, about 130 classes at most: small beside the documents.
    plan = (classes.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source")))
            .select("of", F.col("grade").alias("in_grade"), "rows", "source_size", "target"))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS)
    number = F.xxhash64("doc_id", F.lit(seed))
    rounded = (rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("grade") == F.col("in_grade")))
               .select("doc_id", "source", "size", "alike", "source_size", "target",
                       F.floor(times).cast("int").alias("whole"), (times - F.floor(times)).alias("extra"),
                       _draw(seed, 1).alias("draw"),
                       (F.col("grade") * F.lit(1 << 32) + F.pmod(number, blocks)).alias("block")))
    decided, level = None, 1
    while True:
        rounded = materialise(
            rounded.groupBy("source", "block").applyInArrow(round_block, rounded.schema), "rounded")
        open_ = (F.col("extra") > 0) & (F.col("extra") < 1)
        done = rounded.where(~open_)
        decided = done if decided is None else decided.unionByName(done)
        level += 1
        left = rounded.where(open_).withColumn("draw", _draw(seed, level))
        if left.groupBy("source").count().where("count > 1").isEmpty():
            break
        # Blocks of neighbouring sizes meet on the next level of the tree.
        rank = F.row_number().over(Window.partitionBy("source").orderBy("size", "doc_id")) - 1
        rounded = left.withColumn("block", F.floor(rank / FAN_IN).cast("long"))
    # One fractional document per source is left: its fraction is its chance.
    last = left.withColumn("extra", F.when(F.col("draw") < F.col("extra"), 1.0).otherwise(0.0))
    copies = F.col("whole") + F.col("extra").cast("int")
    return (decided.unionByName(last)
            .withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "source", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken"),
                    F.explode(F.sequence(F.lit(1), F.col("alike"))).alias("occurrence"))
            .drop("occurrence"))


def take_copies(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """The mixed collection: each document as many times as ``mix_sources`` takes it."""
    id_, source, size, copies = (unused(docs, f"mixed_{c}") for c in ("id", "source", "size", "copies"))
    chosen = (mixed.where("copies > 0").select(F.col("doc_id").alias(id_), F.col("source").alias(source),
                                               F.col("size").alias(size), F.col("copies").alias(copies)).distinct())
    return (docs.join(chosen, F.col(id_col).eqNullSafe(F.col(id_)) & F.col(source_col).eqNullSafe(F.col(source))
                      & (word_count(F.col(text_col)) == F.col(size)))
            .withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns))
