"""Two byte-level interpolated Kneser-Ney models with pooled counts for rare n-grams.

Independently trained models differ by chance on every rare phrase, and that noise masks the few
phrases that discriminate between the classes. Both models therefore start from pooled counts,
which also gives them the same continuation counts for backoff. A class uses its own count only
for n-grams ending in a phrase with significantly lower document frequency in that class.

Each n-gram is encoded as an integer with the predicted byte in the most significant position.
The low bytes are its context, and shifting right by one byte gives its backoff n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from settlebook.llm import arrays

ORDER = 6
DISCOUNT = 0.75

# Both models are identical up to this order, as such short n-grams are not meaningful phrases.
SHARED_ORDER = 3

# A significant difference must pass a G-test at p = 0.0001 and exceed the minimum rate ratio.
_MIN_G_STATISTIC = 15.1
_MIN_RATE_RATIO = 4

_TEXT_BITS = 14
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

# One entry per order: (sorted n-grams, discounted probabilities, sorted contexts, backoff
# weights). Probabilities and weights have one column per class.
type Model = list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of `texts`, and the offset of each text.

    Texts are lowercased, and ASCII punctuation and whitespace are replaced with spaces.
    """
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise("", lowered, " " * (ORDER - 1))
    )
    windows = arrays.sliding_uint64(
        np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8)
    )
    is_valid = np.ones(len(data), bool)
    is_valid[offsets[1:, None] - np.arange(1, ORDER)] = False
    grams = (windows[is_valid] & np.uint64(256**ORDER - 1)).view(np.int64)
    return grams, offsets - (ORDER - 1) * np.arange(len(offsets))


def count(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (n-grams, counts, document frequencies) for each chunk of texts and each order.

    Each n-gram is tagged with its order by a sentinel bit above its most significant byte.
    """
    for chunk_start in range(0, len(texts), 1 << _TEXT_BITS):
        grams, offsets = ngrams(texts.slice(chunk_start, 1 << _TEXT_BITS))
        text_ids = arrays.segment_ids(offsets)
        counts = np.ones(len(grams), np.int64)
        for order in range(ORDER, -1, -1):
            packed_keys, inverse = np.unique(
                grams << _TEXT_BITS | text_ids, return_inverse=True
            )
            grams, text_ids = np.divmod(packed_keys, 1 << _TEXT_BITS)
            counts = np.bincount(inverse, counts).astype(np.int64)
            starts = np.flatnonzero(np.diff(grams, prepend=-1))
            doc_freqs = np.diff(starts, append=len(grams))
            yield grams[starts] | 256**order, np.add.reduceat(counts, starts), doc_freqs
            grams >>= 8


def fit(tagged_grams: np.ndarray, counts: np.ndarray, doc_freqs: np.ndarray) -> Model:
    """Fit both models from summed `count` output, sorted by n-gram with one column per class."""
    is_max_order = (tagged_grams >= 256**ORDER) & counts.any(axis=1)
    grams = tagged_grams[is_max_order] - 256**ORDER
    counts = counts[is_max_order].astype(np.float32)
    pooled = counts.sum(axis=1, keepdims=True)
    counts = np.where(
        _is_significantly_rarer(tagged_grams, doc_freqs)[is_max_order], counts, pooled
    )

    model = []
    for order in range(ORDER, 0, -1):
        contexts, inverse = np.unique(
            grams & (256 ** (order - 1) - 1), return_inverse=True
        )
        totals = _sum_by_group(inverse, counts)
        backoff_mass = np.where(
            totals > 0, DISCOUNT * _sum_by_group(inverse, counts > 0), 1
        )
        totals = np.maximum(totals, 1)
        discounted = np.maximum(counts - DISCOUNT, 0) / totals[inverse]
        model.insert(0, (grams, discounted, contexts, backoff_mass / totals))
        grams, inverse = _backoff_ngrams(grams)
        seen = counts > 0
        if order <= SHARED_ORDER + 1:
            seen |= seen[:, ::-1]
        counts = _sum_by_group(inverse, seen)
    return model


def probabilities(model: Model, grams: np.ndarray) -> np.ndarray:
    """Return P(last byte | context) for each n-gram and class. `grams` must be sorted."""
    if not model:
        return np.full((len(grams), 2), 1 / 256)
    known_grams, discounted, contexts, backoff_weights = model[-1]
    backoff_grams, inverse = _backoff_ngrams(grams)
    weights = _look_up(
        contexts, backoff_weights, grams & (256 ** (len(model) - 1) - 1), 1
    )
    backoff_probs = probabilities(model[:-1], backoff_grams)[inverse]
    return _look_up(known_grams, discounted, grams, 0) + weights * backoff_probs


def mean_log_likelihoods(model: Model, texts: pa.Array) -> np.ndarray:
    """Return the mean log-likelihood per byte for each text and class, or 0 for empty texts."""
    grams, offsets = ngrams(texts)
    encoded = pa.array(grams).dictionary_encode()
    unique_grams = encoded.dictionary.to_numpy()
    inverse = encoded.indices.to_numpy()
    sort_order = np.argsort(unique_grams)
    log_probs = np.empty((2, len(unique_grams)))
    log_probs[:, sort_order] = np.log(probabilities(model, unique_grams[sort_order])).T

    lengths = np.diff(offsets)
    non_empty = np.flatnonzero(lengths)
    sums = np.zeros((len(texts), 2))
    for label, values in enumerate(log_probs):
        sums[non_empty, label] = np.add.reduceat(
            values.take(inverse), offsets[non_empty]
        )
    return sums / np.maximum(lengths, 1)[:, None]


def _is_significantly_rarer(
    tagged_grams: np.ndarray, doc_freqs: np.ndarray
) -> np.ndarray:
    """Flag, per class, n-grams that are significantly rarer in it or back off to one that is."""
    is_rarer = np.zeros(doc_freqs.shape, bool)
    if not doc_freqs.any(axis=0).all():
        return is_rarer
    # Under the null hypothesis, a class's expected share is its share of documents for common
    # n-grams and its share of text for rare ones. Test against the larger of the two.
    expected_shares = np.maximum(
        doc_freqs[0] / doc_freqs[0].sum(), doc_freqs.sum(0) / doc_freqs.sum()
    )
    for label, share in enumerate(expected_shares):
        class_freqs, other_freqs = doc_freqs[:, label], doc_freqs[:, 1 - label]
        overrepresented = np.flatnonzero(
            class_freqs * (1 - share) > _MIN_RATE_RATIO * share * other_freqs
        )
        class_freqs, other_freqs = (
            class_freqs[overrepresented],
            other_freqs[overrepresented],
        )
        g_statistic = 2 * sum(
            observed
            * np.log(np.maximum(observed, 1) / (class_freqs + other_freqs) / expected)
            for observed, expected in ((class_freqs, share), (other_freqs, 1 - share))
        )
        is_rarer[overrepresented, 1 - label] = g_statistic >= _MIN_G_STATISTIC
    is_rarer[tagged_grams < 256 ** (SHARED_ORDER + 1)] = False
    backoff_indices = np.searchsorted(tagged_grams, tagged_grams >> 8)
    for _ in range(ORDER - SHARED_ORDER):
        is_rarer |= is_rarer[backoff_indices]
    return is_rarer


def _backoff_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique backoff n-grams and their inverse indices. `grams` must be sorted."""
    backoff_grams = grams >> 8
    is_first = np.diff(backoff_grams, prepend=-1) != 0
    return backoff_grams[is_first], np.cumsum(is_first) - 1


def _sum_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.bincount(groups, column) for column in values.T], 1, dtype=np.float32
    )


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int
) -> np.ndarray:
    if not len(keys):
        return np.full((len(query_keys), 2), default)
    positions = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(
        (keys[positions] == query_keys)[:, None],
        values.take(positions, axis=0),
        default,
    )
