"""Numerical kernels for context mixing (Mahoney, 2005) on arrays of byte n-grams.

An n-gram packs a target byte and the preceding `CONTEXT_BYTES` bytes into one integer, with the
oldest byte least significant. It is the predictors' only input, so identical n-grams are counted
and predicted once.

Each bit of the target byte has one hashed slot per context order. A slot's state is one byte: the
top two bits hold a binned observation count, and the rest hold the logit of a 1 in steps of 0.25.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedforge.llm import arrays

CONTEXT_BYTES = 4
NUM_ORDERS = CONTEXT_BYTES + 1
# Each context uses the slots following its hash, one per proper prefix of a byte's bits.
NUM_NODES = 256
MAX_LOGIT = 8
# The count bins of the three longest contexts select the set of mixing weights.
NUM_GATES = 4**3
NUM_KNOTS = 2 * MAX_LOGIT + 1
NUM_PARAMETERS = NUM_GATES * NUM_ORDERS + NUM_NODES * NUM_KNOTS

BATCH_GRAMS = 256
LEARNING_RATE = 0.05
# Number of bytes between updates to the per-text weights during scoring.
STEP_BYTES = 128
ADAPTATION_RATE = 0.002
NUM_LANES = 32

_END_MARKER = b"\n"
_COUNT_BIN_EDGES = (1, 8, 64)
_PRIOR_COUNT = 0.4


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of all texts and the number of n-grams per text.

    Each text is normalized to lowercase, space-separated words, with a newline as the end marker.
    """
    empty, space = pa.scalar(b""), pa.scalar(b" ")
    normalized = pc.binary_join(arrays.split_words(texts), space)
    data, offsets = arrays.get_binary_buffers(
        pc.binary_join_element_wise(7 * _END_MARKER, normalized, _END_MARKER, empty)
    )
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    valid_mask = np.ones(len(windows), bool)
    valid_mask[offsets[1:-1, None] - np.arange(1, 8)] = False
    ngrams = windows[valid_mask]
    ngrams >>= 8 * (7 - CONTEXT_BYTES)
    return ngrams.view(np.int64), np.diff(offsets) - 7


def extract_bits(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each target byte's eight bits and their node IDs (a leading 1, then the preceding bits)."""
    prefixes = (ngrams >> 8 * CONTEXT_BYTES | NUM_NODES)[:, None] >> np.arange(
        7, -1, -1
    )
    return prefixes & 1, prefixes >> 1


def compute_slot_indices(
    ngrams: np.ndarray, nodes: np.ndarray, order: int, table_size: int
) -> np.ndarray:
    context = (ngrams & 256**CONTEXT_BYTES - 1) >> 8 * (CONTEXT_BYTES - order)
    base_slots = arrays.mix64(context * NUM_ORDERS + order) % np.uint64(
        table_size - NUM_NODES
    )
    return base_slots.view(np.int64)[:, None] + nodes


def quantize_counts(zero_counts: np.ndarray, one_counts: np.ndarray) -> np.ndarray:
    logits = np.log((one_counts + _PRIOR_COUNT) / (zero_counts + _PRIOR_COUNT))
    quantized_logits = np.clip(np.rint(4 * (logits + MAX_LOGIT)), 1, 63).astype(
        np.uint8
    )
    return (
        np.digitize(zero_counts + one_counts, _COUNT_BIN_EDGES).astype(np.uint8) << 6
        | quantized_logits
    )


def initial_parameters() -> np.ndarray:
    """Return uniform mixing weights for every gate, followed by a no-op adaptive probability map."""
    return np.where(
        np.arange(NUM_PARAMETERS) < NUM_GATES * NUM_ORDERS, 1 / NUM_ORDERS, 0
    ).astype(np.float32)


class Prediction:
    """The additive `terms` of each bit's logit: the gated predictors and a correction to their sum.

    The correction comes from an adaptive probability map, which interpolates learned values based
    on the mixed logit and the preceding bits of the byte.
    """

    def __init__(self, ngrams: np.ndarray, table: np.ndarray, parameters: np.ndarray):
        self.bits, nodes = extract_bits(ngrams)
        states = np.stack(
            [
                table[compute_slot_indices(ngrams, nodes, k, len(table))]
                for k in range(NUM_ORDERS)
            ]
        )
        self.inputs = (states & 63) * np.float32(0.25) - MAX_LOGIT
        self.gates = (
            states[-1] >> 6 << 4 | states[-2] >> 6 << 2 | states[-3] >> 6
        ).astype(np.intp)
        weights = parameters[: NUM_GATES * NUM_ORDERS].reshape(NUM_ORDERS, NUM_GATES)
        weighted = self.inputs * weights.take(self.gates, axis=1)
        knot_position = np.clip(weighted.sum(axis=0) + MAX_LOGIT, 0, NUM_KNOTS - 1.001)
        self.knots = (
            NUM_GATES * NUM_ORDERS + nodes * NUM_KNOTS + knot_position.astype(np.intp)
        )
        self.between = knot_position - np.floor(knot_position)
        low = parameters[self.knots]
        high = parameters[self.knots + 1]
        self.terms = np.concatenate([weighted, [low + (high - low) * self.between]])

    def gradient(self, counts: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient w.r.t. the parameters, weighting n-grams by `counts`."""
        error = (self.bits - (1 + np.tanh(self.terms.sum(axis=0) / 2)) / 2) * counts[
            :, None
        ]
        weight_indices = self.gates + NUM_GATES * np.arange(NUM_ORDERS)[:, None, None]
        param_indices = np.concatenate([weight_indices, [self.knots, self.knots + 1]])
        derivatives = np.concatenate([self.inputs, [1 - self.between, self.between]])
        return np.bincount(
            param_indices.ravel(), (derivatives * error).ravel(), NUM_PARAMETERS
        )


def train_online(
    ngrams: np.ndarray, counts: np.ndarray, table: np.ndarray, num_epochs: int
) -> np.ndarray:
    """Train the parameters on mini-batches of n-grams, taking one AdaGrad step per batch."""
    parameters = initial_parameters()
    squared_grad_sum = np.ones(NUM_PARAMETERS)
    for epoch in range(num_epochs):
        permutation = np.argsort(arrays.mix64(ngrams * num_epochs + epoch))
        for batch in np.array_split(permutation, -(-len(permutation) // BATCH_GRAMS)):
            gradient = Prediction(ngrams[batch], table, parameters).gradient(
                counts[batch]
            )
            squared_grad_sum += gradient**2
            parameters += LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return parameters


def compute_code_lengths(
    texts: pa.Array, table: np.ndarray, parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's code length in bits and its normalized length in bytes."""
    ngrams, lengths = extract_ngrams(texts)
    encoded = pa.array(ngrams).dictionary_encode()
    unique_ngrams = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    # Terms are signed so positive values favor the observed bit. The extra row pads shorter texts.
    terms = np.zeros((len(unique_ngrams) + 1, 8, NUM_ORDERS + 1), np.float32)
    for start in range(0, len(unique_ngrams), 8 * BATCH_GRAMS):
        prediction = Prediction(
            unique_ngrams[start : start + 8 * BATCH_GRAMS], table, parameters
        )
        signed_terms = prediction.terms * (2 * prediction.bits.astype(np.float32) - 1)
        terms[start : start + len(prediction.bits)] = signed_terms.transpose(1, 2, 0)
    starts = arrays.lengths_to_offsets(lengths)
    nats = np.zeros(len(texts))
    longest_first = np.argsort(-lengths)
    for batch in np.split(longest_first, range(NUM_LANES, len(texts), NUM_LANES)):
        nats[batch] = _compute_adaptive_log_loss(
            terms, codes, starts[batch], lengths[batch]
        )
    return nats / np.log(2), lengths


def _compute_adaptive_log_loss(
    terms: np.ndarray, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the log loss of each text, adapting a separate set of weights per text.

    Texts must be sorted by descending length. Bytes are always scored before they are used to
    update the weights, so the result is a true code length.
    """
    weights = np.ones((len(starts), NUM_ORDERS + 1, 1), np.float32)
    nats = np.zeros(len(starts))
    padding_nats = 8 * float(np.log(np.float32(2)))
    for offset in range(0, lengths[0], STEP_BYTES):
        num_active = np.count_nonzero(lengths > offset)
        positions = np.arange(offset, offset + STEP_BYTES)
        term_indices = codes.take(starts[:num_active, None] + positions, mode="clip")
        padding_mask = positions >= lengths[:num_active, None]
        term_indices[padding_mask] = len(terms) - 1
        inputs = terms.take(term_indices, axis=0).reshape(
            num_active, 8 * STEP_BYTES, -1
        )
        inverse_probs = 1 + np.exp(
            np.minimum((inputs @ -weights[:num_active])[:, :, 0], 80)
        )
        nats[:num_active] += np.log(inverse_probs).sum(
            axis=1
        ) - padding_nats * padding_mask.sum(axis=1)
        gradient = (1 - 1 / inverse_probs)[:, None, :] @ inputs
        weights[:num_active, :, 0] += np.clip(
            ADAPTATION_RATE * gradient[:, 0], -0.1, 0.1
        )
    return np.maximum(nats, 0)
