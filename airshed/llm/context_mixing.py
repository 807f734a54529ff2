"""Bit-level context-mixing model of byte strings using logistic mixing (Mahoney, "Data Compression Explained").

1. Each predictor counts zeros and ones per context: the previous few bytes plus the preceding bits of the current byte.
2. A mixer takes a weighted sum of the predictors' logits. A gate selects the weights from the longer contexts' counts.
3. An adaptive probability map (APM) adds a correction based on the sum's magnitude and the bit's position in the byte.

Counts are kept separately for every context; see ``context_counts``. The mixer weights and APM are trained online: each
task predicts its stream of bits and updates its parameters as it goes, and the results are averaged across tasks.
Training uses leave-one-out counts, which exclude the bit being predicted as if it came last in the corpus; otherwise
the mixer would overfit to contexts that occur only once.

Input strings are in the ``piece`` column, with their occurrence counts in ``weight``. The first ``LEAD`` bytes of a
piece are context only.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.context_counts import (
    ORDERS,
    ContextCounts,
    iter_query_counts,
    count_contexts,
    iter_training_counts,
)
from airshed.llm.packets import PACKET_SCHEMA, pack, unpack
from airshed.plans.models.fitting import sum_over_tasks
from airshed.scratch import materialize

_BYTES_PER_STEP = 2048
_PIECES_PER_BUCKET = 2**16
_PIECE_LOSS_DTYPE = np.dtype([("piece", np.int64), ("nats", np.float32)])
_PSEUDO_COUNT = np.float32(0.1)
_CONFIDENCES, _KNOTS = 8, 16
_N_GATES = _CONFIDENCES**2
_N_WEIGHTS = len(ORDERS) * _N_GATES
_N_CORRECTIONS = 8 * _KNOTS
_LEARNING_RATE = 0.08


@dataclass(frozen=True)
class ContextMixer:
    """A trained model: the predictors' ``counts`` and the mixer and APM ``parameters``."""

    counts: ContextCounts
    parameters: np.ndarray

    def with_code_lengths(self, pieces: DataFrame) -> DataFrame:
        """Add a ``bits`` column with the code length of each ``piece``, excluding its leading context bytes."""
        frequent = self.counts.frequent
        parameters = self.parameters

        def compute_losses(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_counts in iter_query_counts(batches, frequent.value):
                logits = (
                    _predict(bit_counts, parameters).logits
                    for _, bit_counts in batch_counts.steps(_BYTES_PER_STEP)
                )
                nats = np.concatenate(
                    [
                        np.log1p(np.exp(-step_logits)).sum(axis=0)
                        for step_logits in logits
                    ]
                )
                losses = np.rec.fromarrays(
                    [batch_counts.tags, nats[batch_counts.same_as]],
                    dtype=_PIECE_LOSS_DTYPE,
                )
                yield pack(losses, batch_counts.tags // _PIECES_PER_BUCKET)

        def sum_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for bucket, chunks in unpack(batches, _PIECE_LOSS_DTYPE):
                offset = bucket * _PIECES_PER_BUCKET
                nats = sum(
                    np.bincount(
                        chunk["piece"] - offset, chunk["nats"], _PIECES_PER_BUCKET
                    )
                    for chunk in chunks
                )
                indices = np.flatnonzero(nats)
                yield pa.record_batch(
                    {"piece_no": offset + indices, "bits": nats[indices] / np.log(2)}
                )

        numbered = materialize(
            pieces.withColumn("piece_no", F.monotonically_increasing_id()),
            "numbered-pieces",
        )
        packets = self.counts.beside(
            numbered.selectExpr("piece", "piece_no AS tag")
        ).mapInArrow(compute_losses, PACKET_SCHEMA)
        bits = (
            packets.repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(sum_losses, "piece_no bigint, bits double")
        )
        return (
            numbered.join(bits.hint("merge"), "piece_no", "left")
            .fillna(0, "bits")
            .drop("piece_no")
        )


def train_mixer(pieces: DataFrame, table_bits: int = 21) -> ContextMixer:
    """Train on all rows. ``table_bits`` limits how many counts are broadcast, not the total number of counts."""
    counts = count_contexts(pieces, table_bits)
    frequent = counts.frequent

    def train_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        parameters = _init_parameters()
        grad_sq_sums = np.zeros(_N_WEIGHTS + _N_CORRECTIONS)
        for batch_counts in iter_training_counts(batches, frequent.value):
            sample_weights = np.bincount(
                batch_counts.same_as, batch_counts.tags
            ).astype(np.float32)
            for rows, bit_counts in batch_counts.steps(_BYTES_PER_STEP):
                gradient = _gradient(
                    _predict(bit_counts, parameters, leave_out=1), sample_weights[rows]
                )
                grad_sq_sums += np.square(gradient)
                parameters += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sums + 1)
        # A task contributes to the average only for the parameters it updated.
        return np.append(parameters * (grad_sq_sums > 0), grad_sq_sums > 0)

    sums, task_counts = np.split(
        sum_over_tasks(
            counts.gathered(), train_partition, 2 * (_N_WEIGHTS + _N_CORRECTIONS)
        ),
        2,
    )
    parameters = np.where(
        task_counts > 0, sums / np.maximum(task_counts, 1), _init_parameters()
    )
    return ContextMixer(counts, parameters.astype(np.float32))


class _Prediction(NamedTuple):
    """Forward-pass values for each bit of each byte. Logits are the log odds of the observed bit."""

    inputs: np.ndarray
    gates: np.ndarray
    knots: np.ndarray
    mixed: np.ndarray
    logits: np.ndarray


def _init_parameters() -> np.ndarray:
    return np.append(
        np.full(_N_WEIGHTS, 1 / len(ORDERS)), np.zeros(_N_CORRECTIONS)
    ).astype(np.float32)


def _predict(
    bit_counts: np.ndarray, parameters: np.ndarray, leave_out: int = 0
) -> _Prediction:
    """Run the forward pass. Each step is odd in the logits and symmetric in the counts, so P(0) + P(1) = 1."""
    observed = np.maximum(bit_counts[0] - leave_out, 0) + _PSEUDO_COUNT
    opposite = bit_counts[1] + _PSEUDO_COUNT
    inputs = np.log(observed / opposite)
    confidences = np.minimum(
        np.log2(observed[-2:] + opposite[-2:] + 3) / 2, _CONFIDENCES - 1
    ).astype(np.int32)
    gates = (confidences[0] * _CONFIDENCES + confidences[1]).astype(np.intp)
    weights = parameters[:_N_WEIGHTS].reshape(len(ORDERS), _N_GATES).take(gates, axis=1)
    mixed = (weights * inputs).sum(axis=0).clip(0.5 - _KNOTS, _KNOTS - 0.5)
    knots = np.abs(mixed).astype(np.int32) + np.arange(8)[:, None] * _KNOTS
    return _Prediction(
        inputs,
        gates,
        knots,
        mixed,
        mixed + np.sign(mixed) * parameters[_N_WEIGHTS:].take(knots),
    )


def _gradient(prediction: _Prediction, sample_weights: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gradient. The mixer and the APM each use their own prediction error."""
    mixer_error, apm_error = (
        sample_weights / (1 + np.exp(logits))
        for logits in (prediction.mixed, prediction.logits)
    )
    gates = prediction.gates.ravel()
    knots = prediction.knots.ravel()
    mixer_grads = [
        np.bincount(gates, (values * mixer_error).ravel(), _N_GATES)
        for values in prediction.inputs
    ]
    apm_grad = np.bincount(
        knots, (np.sign(prediction.mixed) * apm_error).ravel(), _N_CORRECTIONS
    )
    return np.concatenate([*mixer_grads, apm_grad])
