"""Fitting the byte network to every row of a table of labelled texts.

The rows are dealt into shards of bounded size.  In each round all shards go on
from the same network, learn from their own rows, and their networks are averaged.
Every shard also sees a small set of common texts, so what these teach is not
forgotten however large the table is.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.convnet import ByteConvNet

SHARD_ROWS = 2000
SHARD_BYTES = 1 << 24
"""Size of a shard, about; one text may be longer."""

ROUNDS = 2
EPOCHS = 4
"""Passes over the rows in each round."""


def fit_to_table(network: ByteConvNet, examples: DataFrame, common: list[bytes], labels: np.ndarray) -> ByteConvNet:
    """Fit ``network`` to all ``examples`` (text, label 1 or 0) and the ``common`` texts with their ``labels``."""
    rows, size = examples.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    shards = max(math.ceil(rows / SHARD_ROWS), math.ceil(size / SHARD_BYTES))
    if not shards:
        return network.fit(common, labels, ROUNDS * EPOCHS)
    dealt = examples.select("text", "label", F.pmod(F.xxhash64("text"), F.lit(shards)).alias("shard")).repartition(shards, "shard")
    for number in range(ROUNDS):
        network.restore(_mean_after_round(dealt, network, common, labels, number))
    return network


def _mean_after_round(dealt: DataFrame, network: ByteConvNet, common: list[bytes], labels: np.ndarray, number: int) -> np.ndarray:
    """Mean state of the networks that go on from ``network`` in every shard."""
    shared = dealt.sparkSession.sparkContext.broadcast((network, common, labels))

    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        network, common, labels = shared.value
        frame = frame.sort_values(["text", "label"])  # the same order in every run
        texts, known = [*common, *(t.encode() for t in frame["text"])], np.concatenate([labels, frame["label"]])
        local = ByteConvNet(network.taps.shape[2]).restore(network.state())
        local.resume(texts, known, range(number * EPOCHS, (number + 1) * EPOCHS), ROUNDS * EPOCHS, seed=number)
        return pd.DataFrame({"state": [local.state()]})

    learned = dealt.groupBy("shard").applyInPandas(learn, "state array<double>")
    mean = learned.select(F.posexplode("state")).groupBy("pos").agg(F.avg("col").alias("value")).toPandas()
    return mean.sort_values("pos")["value"].to_numpy()
