"""Score document quality with supervised subword embeddings.

Shards of the training sample run gradient descent in parallel from the same weights, and their weights are averaged
after each epoch. A score depends only on the full text, so duplicate rows get the same score.
A null or empty text is scored by its end-of-text marker. Without labelled documents, every score is 0.5.
Texts are never truncated, other columns are ignored regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from skyclass.llm.batches import map_rows
from skyclass.llm.documents import select_id_and_text, sample_labelled_documents
from skyclass.llm.subwords import SubwordHasher, Weights
from skyclass.sources.workspace import materialize

_WEIGHTS_SCHEMA = "shard bigint, embeddings binary, output binary, bias binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Training uses at most ``max_examples`` labelled documents, sampled by hash, in shards of ``shard_examples``."""

    max_examples: int = 6_000
    shard_examples: int = 1_000
    dimensions: int = 8
    passes: int = 3
    steps: int = 3_000
    rate: float = 0.02
    seed: int = 1


@dataclass(frozen=True)
class QualityModel:
    subwords: SubwordHasher
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        subwords: SubwordHasher = SubwordHasher(),
        training: TrainingConfig = TrainingConfig(),
    ) -> QualityModel:
        """Train on a 0/1 label. Each shard runs ``steps`` steps per epoch; the learning rate decays linearly to 0."""
        sample = materialize(
            sample_labelled_documents(
                docs, labels, label, training.max_examples, training.seed
            )
        )
        n_shards = math.ceil(sample.count() / training.shard_examples)
        weights = Weights.initial(subwords, training.dimensions, training.seed)
        if not n_shards:
            return cls(subwords, weights)
        sharded = sample.withColumn("shard", pmod("draw", lit(n_shards)))
        shards = sharded.repartition(n_shards, "shard").groupBy("shard")
        lr_schedule = np.linspace(
            training.rate, 0, training.passes * training.steps
        ).reshape(training.passes, -1)
        for epoch, rates in enumerate(lr_schedule):
            train_fn = partial(
                _train_shard, subwords, weights, rates, [training.seed, epoch]
            )
            weights = _average_weights(
                shards.applyInArrow(
                    lambda shard: train_fn(shard), _WEIGHTS_SCHEMA
                ).toArrow(),
                weights,
            )
        return cls(subwords, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the softmax probability of label 1, for every row."""
        score_fn = partial(_score_documents, self.subwords, *self.weights.log_odds())
        return map_rows(
            select_id_and_text(docs), score_fn, "doc_id bigint, score double"
        )


def _train_shard(
    subwords: SubwordHasher,
    start: Weights,
    rates: np.ndarray,
    seed: list[int],
    shard: pa.Table,
) -> pa.Table:
    shard = shard.sort_by("doc_id")
    examples = [
        (*subwords.weighted(text.as_py()), label.as_py())
        for text, label in zip(shard["text"], shard["label"])
    ]
    weights = Weights(*(values.copy() for values in vars(start).values()))
    weights.descend(examples, rates, seed)
    serialized = {name: [values.tobytes()] for name, values in vars(weights).items()}
    return pa.table({"shard": shard["shard"][:1], **serialized})


def _average_weights(shard_weights: pa.Table, template: Weights) -> Weights:
    def average_column(name: str, shape: tuple[int, ...]) -> np.ndarray:
        total = sum(
            np.frombuffer(values.as_buffer(), np.float32)
            for values in sorted_weights[name]
        )
        return total.reshape(shape) / len(shard_weights)

    sorted_weights = shard_weights.sort_by("shard")
    return Weights(
        *(average_column(name, values.shape) for name, values in vars(template).items())
    )


def _score_documents(
    subwords: SubwordHasher,
    log_odds: np.ndarray,
    constant: float,
    docs: Iterable[tuple],
) -> Iterator[tuple]:
    for doc_id, text in docs:
        feature_groups = subwords.groups(text)
        logit = constant + sum(
            float(log_odds.take(indices).mean()) for indices in feature_groups
        ) / len(feature_groups)
        yield doc_id, (1 + math.tanh(logit / 2)) / 2
