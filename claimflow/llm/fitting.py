"""What the text classifiers share: drawing a bounded sample and calibrating scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(rows: DataFrame, column: str, n_rows: int) -> DataFrame:
    """About ``n_rows`` of ``rows`` at most, drawn by the hash of ``column``; rows that are alike there count once.

    The same rows give the same sample, however they are laid out.
    """
    share = min(1.0, n_rows / max(rows.count(), 1))
    key = F.xxhash64(column)
    return rows.where(F.pmod(key, F.lit(1 << 30)) < int(share * (1 << 30))).withColumn("sample_key", key).dropDuplicates(["sample_key"]).drop("sample_key")


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the logits under which held-back rows of the given classes are likeliest; 1 without rows.

    One more row is taken to be wrong than was seen, so that scores stay below 1 where all were right.
    """
    if not len(logits):
        return 1.0
    rows, doubt = np.arange(len(classes)), 1 / (len(classes) + 2)

    def loss(t: float) -> float:
        logs = np.log(softmax(logits / t) + 1e-12)
        return -((1 - doubt) * logs[rows, classes] + doubt * logs.mean(axis=1)).mean()

    return float(min(np.geomspace(0.05, 20, 121), key=loss))
