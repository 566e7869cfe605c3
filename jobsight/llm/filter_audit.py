"""How a chain of document filters interacts: what each one removes in every possible order.

Every document is judged by all filters once. Per part of the corpus, the failures are counted
in a tensor with one axis of length two (pass, fail) for each filter. What a filter removes after
others is a contraction of that tensor: an axis is reduced to passes, to fails, or summed up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.config import stored
from jobsight.llm.text import slices, utf8

#: The filters by letter; a document that meets the condition fails.
FILTERS = {
    "A": "has under 100 words",
    "B": "has distinct words for under 80 % of its words",
    "C": "has capital letters A-Z for over 10 % of its characters",
    "D": "holds one of # $ % & * |",
    "E": "has the text of a document with a smaller id",
}
_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"
_CONTINUATION = bytes(range(0x80, 0xC0))
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)


def failures_of(text: bytes) -> int:
    """Bits of the filters A to D that a text fails; A is the lowest."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUATION))
    return (
        (len(words) < 100)
        | (100 * len(set(words)) < 80 * len(words)) << 1
        | (100 * capitals > 10 * characters) << 2
        | (len(text.translate(None, _SYMBOLS)) < len(text)) << 3
    )


def document_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``doc_id``, ``part`` and ``failed``, a bit for each of ``FILTERS``, of every row of ``docs``.

    A null text is empty and a null part an empty string. Rows that share an id aren't copies of
    each other; a null id counts as larger than any other. An empty table gives an empty table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = utf8(part.column("text"))
                failed = pa.array(map(failures_of, texts), pa.int32())
                hashes = pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())
                yield pa.record_batch([part.column("doc_id"), part.column("part"), failed, hashes], names=["doc_id", "part", "failed", "hash"])

    named = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(text_col).alias("text")
    )
    judged = stored(named.mapInArrow(run, "doc_id bigint, part string, failed int, hash binary"))
    first = judged.groupBy("hash").agg(F.min("doc_id").alias("first")).withColumn("is_first", F.lit(True))
    same = (judged["hash"] == first["hash"]) & judged["doc_id"].eqNullSafe(first["first"])
    repeats = F.when(F.col("is_first"), 0).otherwise(1 << 4)
    return judged.join(first, same, "left").select("doc_id", "part", F.col("failed").bitwiseOR(repeats).alias("failed"))


def _selected(orders: list[tuple[int, ...]], earlier: tuple, own: tuple, later: tuple) -> np.ndarray:
    """For each order and step, what to take along each axis: rows, axes, (pass, fail)."""
    chosen = np.empty((len(orders), len(orders[0]), len(orders[0]), 2), np.int64)
    for order, steps in zip(orders, chosen):
        for step, selection in enumerate(steps):
            for place, axis in enumerate(order):
                selection[axis] = earlier if place < step else own if place == step else later
    return chosen.reshape(-1, *chosen.shape[2:])


def contract(counts: np.ndarray) -> dict[str, np.ndarray]:
    """The figures of every order and step from tensors of documents, good ones and toxic ones.

    ``counts`` has an axis for these three and then one of length two for each filter.
    """
    size = counts.ndim - 1
    orders = list(permutations(range(size)))
    axes = ascii_lowercase[:size]
    rule = f"z{axes}," + ",".join(f"y{axis}" for axis in axes) + "->zy"

    def taken(*selection: tuple) -> np.ndarray:
        return np.einsum(rule, counts, *_selected(orders, *selection).transpose(1, 0, 2), optimize=True)

    own = np.array(orders).ravel()
    removed, good, toxic = taken(PASS, FAIL, ALL)
    return {
        "order": np.repeat(np.arange(len(orders)), size),
        "step": np.tile(np.arange(1, size + 1), len(orders)),
        "kept": taken(PASS, PASS, ALL)[0],
        "removed": removed,
        "redundant": taken(ALL, FAIL, ALL)[0] - removed,
        "unique_fails": taken(PASS, FAIL, PASS)[0],
        "good_lost": good,
        "toxic_lost": toxic,
        "shapley": np.array([removed[own == axis].sum() for axis in range(size)])[own],
    }


def audit(failures: DataFrame, labels: DataFrame, filters: str = "".join(FILTERS)) -> DataFrame:
    """What the filters remove from each part, for all orders in which they can be applied.

    ``failures`` has ``doc_id``, ``part`` and ``failed`` with a bit for each letter of
    ``filters``, lowest first; ``labels`` has ``doc_id``, ``quality`` and ``toxic``. Returns a row
    for each ``part``, ``filter_order`` and ``step`` (from 1), with counts of documents:

    - ``kept`` after the step and ``removed`` by it, ``good_lost`` and ``toxic_lost`` of these;
    - ``redundant``: failed, but removed by an earlier filter;
    - ``unique_fails``: failed by this filter alone;
    - ``shapley``: removed by the step's filter, summed over all orders.

    There are as many orders as permutations, so use a handful of filters. An empty table gives an
    empty table; documents without a label are neither good nor toxic.
    """
    known = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    counted = failures.join(known, "doc_id", "left").groupBy("part", "failed")
    counted = counted.agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    orders = ["".join(order) for order in permutations(filters)]

    def contracted(group: pa.Table) -> pa.Table:
        counts = np.zeros((3, 1 << len(filters)), np.int64)
        counts[:, group.column("failed").to_numpy()] = [group.column(name).to_numpy() for name in ("n", "good", "toxic")]
        # The highest bit comes first in a mask read as an index, so the axes are turned round.
        tensor = counts.reshape(3, *[2] * len(filters)).transpose(0, *range(len(filters), 0, -1))
        figures = contract(tensor)
        named = [orders[i] for i in figures.pop("order")]
        return pa.table({"part": [group.column("part")[0].as_py()] * len(named), "filter_order": named, **figures})

    figures = "kept bigint, removed bigint, redundant bigint, unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
    result = counted.groupBy("part").applyInArrow(contracted, f"part string, filter_order string, step bigint, {figures}")
    return result.withColumn("step", F.col("step").cast("int"))
