"""Mix sources to target weights by Pfair scheduling, with built-in functions only.

The output is a stream of blocks. A source of weight w should have had w * t of the first t
blocks, so its i-th block (from 0) is released at floor(i / w) and due at ceil((i + 1) / w). Taking
the released block with the earliest deadline at each step meets every deadline, which keeps
each source within one block of its share at every point of the stream.

Weights are whole numbers of blocks per frame. All sources are exactly on target at the end of
a frame, so every frame repeats the same schedule; it is worked out once and its size depends
on the frame alone. Documents find their places by arithmetic on their rank within the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.shared import rank_within
from featureflow.session import read_table

FRAME = 1000
BLOCK = 4
TEMPERATURE = 0.7


def blocks_per_frame(weights: dict[str | None, float], frame: int = FRAME) -> dict[str | None, int]:
    """Round ``weights`` to whole blocks: at least one a source, ``frame`` in all.

    The frame grows if there are more sources than half its blocks.
    """
    if not weights:
        return {}
    if any(not w > 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    frame = max(frame, 2 * len(weights))
    total = sum(weights.values())
    spare = frame - len(weights)
    exact = {s: spare * w / total for s, w in weights.items()}
    out = {s: 1 + int(x) for s, x in exact.items()}
    by_rest = sorted(weights, key=lambda s: (int(exact[s]) - exact[s], s is None, str(s)))
    for s in by_rest[: frame - sum(out.values())]:
        out[s] += 1
    return out


def frame_schedule(shares: dict[str | None, int]) -> list[tuple[str | None, int]]:
    """The (source, block) of each place in a frame: released blocks, earliest deadline first."""
    frame = sum(shares.values())
    done = dict.fromkeys(shares, 0)
    order = sorted(shares, key=lambda s: (s is None, str(s)))
    out = []
    for t in range(frame):
        ready = [s for s in order if done[s] < shares[s] and done[s] * frame // shares[s] <= t]
        # Of equal deadlines, the heavier source goes first: its next window opens sooner.
        s = min(ready, key=lambda s: (-(-(done[s] + 1) * frame // shares[s]), -shares[s]))
        out.append((s, done[s]))
        done[s] += 1
    return out


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, frame: int = FRAME,
                block: int = BLOCK, temperature: float = TEMPERATURE) -> DataFrame:
    """Lay ``docs`` out as a stream in which every source holds its target weight.

    Every document appears. The stream ends once each source has been read in full, so sources
    that are small for their weight are read again: ``epoch`` counts the readings from 0.
    ``weights`` maps sources to weights; without it a source's weight is its number of documents
    to the power ``temperature``, which lifts small sources. A null source is a source of its
    own. Returns the columns of ``docs`` in the struct ``document``, and source, epoch, slot (the
    place of its block in the stream, from 0) and place (within the block).
    """
    spark = docs.sparkSession
    sizes = {r["source"]: r["count"] for r in docs.groupBy("source").count().collect()}
    if weights is None:
        weights = {s: n**temperature for s, n in sizes.items()}
    elif missing := set(sizes) - set(weights):
        raise ValueError(f"no weight for sources {sorted(map(str, missing))}")
    shares = blocks_per_frame({s: weights[s] for s in sizes}, frame)
    schedule = frame_schedule(shares)
    places: dict[str | None, list[int]] = {s: [] for s in shares}
    for at, (s, _) in enumerate(schedule):
        places[s].append(at)

    def slot_of(source: str | None, i: int) -> int:
        return i // shares[source] * len(schedule) + places[source][i % shares[source]]

    last = max((slot_of(s, (n - 1) // block) for s, n in sizes.items()), default=-1)
    # A source's documents that fit up to the last slot: whole frames, then the rest of one.
    room = {s: block * (last // len(schedule) * shares[s] + sum(p <= last % len(schedule) for p in places[s]))
            for s in shares}
    plan = spark.createDataFrame(
        [(s, sizes[s], shares[s], room[s], places[s]) for s in shares],
        "_source string, _size long, _share long, _room long, _places array<long>")

    rows = docs.select(F.struct("*").alias("document"), F.col("source"), F.col("doc_id"))
    ranked = rank_within(rows, ["source"], [F.xxhash64("doc_id"), F.col("doc_id")], "_rank")
    epochs = F.floor((F.col("_room") - 1 - F.col("_rank")) / F.col("_size"))
    stream = ranked.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source"))).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), epochs)).alias("epoch"))
    i = F.col("_rank") + F.col("epoch") * F.col("_size")
    return stream.withColumn("_i", i).withColumn("_block", F.floor(F.col("_i") / block)).select(
        "document", "source", "epoch",
        (F.floor(F.col("_block") / F.col("_share")) * len(schedule)
         + F.element_at("_places", (F.col("_block") % F.col("_share") + 1).cast("int"))).alias("slot"),
        (F.col("_i") % block).cast("int").alias("place"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mixed stream, in its order, with its own columns only."""
    return mix_sources(docs, **options).orderBy("slot", "place").select("document.*")


def mixed_sources_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The mixed stream over the documents table: where each document stands."""
    return mix_sources(read_table(spark, table_dir, "documents").select("doc_id", "source")).select(
        F.col("document.doc_id").alias("doc_id"), "source", "epoch", "slot", "place")
