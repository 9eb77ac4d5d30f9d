"""Toxicity classifier with word and character embeddings, overlapping windows and document-level labels.

The network (:mod:`skyalmanac.llm.recurrent`) receives each word's embedding concatenated with its max-pooled character
n-gram embeddings, so it generalises to unseen inflections of a known stem. A text's score is its maximum window score.

Labels do not locate the toxic span, so training alternates between selecting each text's highest-scoring window and
fitting on those windows. To train from only a few hundred labels, the first embedding dimension is a count-based log
odds ratio of the word or n-gram in toxic versus clean texts. Training texts use out-of-fold counts, which prevents
target leakage and lets the network learn how well the log odds generalise to new text.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyalmanac.llm import arrays, recurrent

WINDOW_WORDS = 96
WINDOW_STRIDE = 80
# Shorter n-grams would match insults inside harmless words that are absent from the training set.
_NGRAM_BYTES = (6, 8)
_WORD_BYTE_CLASS = arrays.byte_class(
    b"abcdefghijklmnopqrstuvwxyz0123456789*@$" + bytes(range(128, 256))
)
_EMBEDDING_DIM = 4
_HIDDEN_SIZE = 8
_MAX_FEATURES = 100_000
_NUM_FOLDS = 10
_PRIOR_COUNT = 20
_EPOCHS, _STEPS_PER_EPOCH = 5, 55
_TOXIC_PER_STEP, _CLEAN_PER_STEP = 24, 72
# A text's sampling weight is its prediction error plus this per-class base weight.
_TOXIC_CHANCE, _CLEAN_CHANCE = 0.3, 0.05
_NETWORK_RATE, _VECTOR_RATE = 0.02, 0.02
# Input noise keeps the network from overfitting to the few toxic windows.
_INPUT_NOISE = 0.2
# Fraction of training windows with word embeddings zeroed, so the network learns to use n-grams for unseen words.
_WORD_DROPOUT = 0.15
_WINDOWS_PER_BATCH = 512
_WORDS_PER_BATCH = 20_000


class _TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The last distinct word is the empty token used to pad short windows."""

    distinct: pa.Array
    sequence: np.ndarray
    offsets: np.ndarray


def _concat_offsets(offsets: Iterable[np.ndarray]) -> np.ndarray:
    return arrays.offsets_of(np.concatenate([np.diff(part) for part in offsets]))


def _words(texts: pa.Array) -> _TokenizedTexts:
    chunks = (
        arrays.flatten_bytes(pc.utf8_lower(texts[chunk]))
        for chunk in arrays.chunk_slices(texts)
    )
    words, offsets = zip(
        *(arrays.split_words(*chunk, _WORD_BYTE_CLASS) for chunk in chunks)
    )
    encoded = (
        pa.chunked_array([*words, [b""]], pa.large_binary())
        .dictionary_encode()
        .combine_chunks()
    )
    return _TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), _concat_offsets(offsets)
    )


def _windows(words: _TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows covering every word (at least one per text) and the per-text window offsets."""
    counts = (
        np.maximum(-(-(np.diff(words.offsets) - WINDOW_WORDS) // WINDOW_STRIDE), 0) + 1
    )
    starts = (
        np.repeat(words.offsets[:-1], counts)
        + arrays.concat_ranges(np.zeros_like(counts), counts) * WINDOW_STRIDE
    )
    positions = starts[:, None] + np.arange(WINDOW_WORDS)
    positions[positions >= np.repeat(words.offsets[1:], counts)[:, None]] = -1
    return words.sequence[positions], arrays.offsets_of(counts)


def _word_features(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return words, np.arange(len(words) + 1)


def _char_ngram_features(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    space = pa.scalar(b" ", words.type)
    empty = pa.scalar(b"", words.type)
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(space, words, space, empty)
    )
    counts = np.maximum(np.diff(offsets) - min(_NGRAM_BYTES) + 1, 1)
    starts = arrays.concat_ranges(offsets[:-1], counts)
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    lengths = np.minimum(np.repeat(offsets[1:], counts) - starts, 8)
    ngrams = (
        arrays.sliding_uint64_view(np.pad(data, (0, 8)))[starts] & masks[lengths]
    )[:, None] & masks[list(_NGRAM_BYTES)]
    return pa.array(ngrams.ravel()), arrays.offsets_of(counts) * len(_NGRAM_BYTES)


# One extractor per network input. Each returns the flattened features and their per-word offsets.
_FEATURE_EXTRACTORS = (_word_features, _char_ngram_features)


def _lookup_feature_indices(vocabulary: pa.Array, features: pa.Array) -> np.ndarray:
    """Return each feature's embedding table index. Out-of-vocabulary features map to the last index."""
    return pc.index_in(features, vocabulary).fill_null(len(vocabulary)).to_numpy()


def _max_pool(
    table: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Max-pool a (dimension, feature) table over each word's features."""
    return np.stack(
        [np.maximum.reduceat(row.take(indices), offsets[:-1]) for row in table]
    )


def _compute_logits(
    weights: recurrent.Weights, vectors: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    batches = np.array_split(windows, len(windows) // _WINDOWS_PER_BATCH + 1)
    return np.concatenate(
        [
            recurrent.forward(weights, vectors.take(b.T, axis=1).swapaxes(0, 1))[0]
            for b in batches
        ]
    )


class ToxicityModel(NamedTuple):
    """A trained classifier of a few megabytes at most."""

    vocabularies: list[pa.Array]
    tables: list[np.ndarray]
    weights: recurrent.Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability across its windows."""
        words = _words(texts)
        inputs = zip(
            self.vocabularies,
            self.tables,
            (extractor(words.distinct) for extractor in _FEATURE_EXTRACTORS),
        )
        vectors = [
            _max_pool(table, _lookup_feature_indices(vocab, features), offsets)
            for vocab, table, (features, offsets) in inputs
        ]
        windows, offsets = _windows(words)
        max_logits = np.maximum.reduceat(
            _compute_logits(self.weights, np.concatenate(vectors), windows),
            offsets[:-1],
        )
        return recurrent.sigmoid(max_logits.astype(np.float64))


class _TrainableEmbedding:
    """A trainable word or character n-gram embedding. ``doc_freqs`` holds document counts by (fold, label, word)."""

    def __init__(
        self,
        extractor: Callable,
        words: pa.Array,
        doc_freqs: np.ndarray,
        rng: np.random.Generator,
    ):
        batches = [
            slice(start, start + _WORDS_PER_BATCH)
            for start in range(0, len(words), _WORDS_PER_BATCH)
        ]
        self.vocabulary = self._most_frequent(
            (*extractor(words[batch]), doc_freqs[..., batch]) for batch in batches
        )
        # Arrow would otherwise retain its hash table memory indefinitely, which is several times the size of the texts.
        pa.default_memory_pool().release_unused()
        size = len(self.vocabulary) + 1
        counts = np.zeros((_NUM_FOLDS, 2, size), np.float32)
        indices = []
        offsets = []
        for batch in batches:
            features, batch_offsets = extractor(words[batch])
            indices.append(_lookup_feature_indices(self.vocabulary, features))
            offsets.append(batch_offsets)
            for group in np.ndindex(_NUM_FOLDS, 2):
                counts[group] += np.bincount(
                    indices[-1],
                    np.repeat(doc_freqs[group][batch], np.diff(batch_offsets)),
                    size,
                )
        self._rows = np.concatenate(indices)
        self._offsets = _concat_offsets(offsets)
        self._evidence = np.stack(
            [self._log_odds(counts.sum(axis=0) - fold_counts) for fold_counts in counts]
        )
        self.evidence_by_fold = _max_pool(self._evidence, self._rows, self._offsets)
        self._learned = rng.normal(0, 0.01, (_EMBEDDING_DIM - 1, size)).astype(
            np.float32
        )

    @staticmethod
    def _most_frequent(
        batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    ) -> pa.Array:
        """Build the vocabulary from the most frequent features that occur more than once."""
        dictionaries, counts = [], []
        for features, offsets, doc_freqs in batches:
            encoded = features.dictionary_encode()
            dictionaries.append(encoded.dictionary)
            counts.append(
                np.bincount(
                    encoded.indices,
                    np.repeat(doc_freqs.sum(axis=(0, 1)), np.diff(offsets)),
                )
            )
        encoded = pa.concat_arrays(dictionaries).dictionary_encode()
        frequency = np.bincount(encoded.indices, np.concatenate(counts))
        top_indices = np.argsort(-frequency, kind="stable")[:_MAX_FEATURES]
        return encoded.dictionary.take(top_indices[frequency[top_indices] > 1])

    @staticmethod
    def _log_odds(counts: np.ndarray) -> np.ndarray:
        """Return each feature's toxic-to-clean log odds ratio, floored at 0 and shrunk towards 0 for rare features."""
        class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
        log_clean, log_toxic = np.log(counts / class_priors + _PRIOR_COUNT)
        return np.append(np.maximum(log_toxic - log_clean, 0)[:-1], 0).astype(
            np.float32
        )

    def table(self) -> np.ndarray:
        """Return the final embedding table for all features."""
        return np.concatenate(
            [self._evidence.mean(axis=0, keepdims=True), self._learned]
        )

    def all_learned(self) -> np.ndarray:
        """Return the learned embedding dimensions for all words."""
        return _max_pool(self._learned, self._rows, self._offsets)

    def learned(self, words: np.ndarray) -> tuple[np.ndarray, Callable]:
        """Return the learned embedding dimensions for ``words`` and a callback that applies a gradient descent step."""
        sizes = self._offsets[words + 1] - self._offsets[words]
        indices = self._rows[arrays.concat_ranges(self._offsets[words], sizes)]
        pooled = _max_pool(self._learned, indices, arrays.offsets_of(sizes))

        def apply_gradient(gradient: np.ndarray) -> None:
            word_indices = np.repeat(np.arange(len(words)), sizes)
            dims, argmax = np.nonzero(
                self._learned[:, indices] == pooled[:, word_indices]
            )
            np.subtract.at(
                self._learned,
                (dims, indices[argmax]),
                _VECTOR_RATE * gradient[dims, word_indices[argmax]],
            )

        return pooled, apply_gradient


class _Trainer:
    def __init__(self, texts: pa.Array, is_toxic: np.ndarray, seed: int):
        self._random = np.random.default_rng(seed)
        self._toxic = is_toxic
        self._folds = np.empty(len(is_toxic), int)
        self._folds[np.argsort(is_toxic, kind="stable")] = (
            np.arange(len(is_toxic)) % _NUM_FOLDS
        )
        words = _words(texts)
        (self._windows, self._offsets), self._empty_word = (
            _windows(words),
            words.sequence[-1],
        )

        doc_freqs = np.zeros((_NUM_FOLDS, 2, len(words.distinct)), np.float32)
        for fold, label, word_ids in zip(
            self._folds,
            is_toxic.astype(int),
            np.split(words.sequence, words.offsets[1:]),
        ):
            doc_freqs[fold, label, word_ids] += 1
        self._inputs = [
            _TrainableEmbedding(extractor, words.distinct, doc_freqs, self._random)
            for extractor in _FEATURE_EXTRACTORS
        ]
        self._weights = recurrent.init_weights(
            _EMBEDDING_DIM * len(self._inputs), _HIDDEN_SIZE, self._random
        )
        self._optimiser = recurrent.Adam(self._weights)

    def _worst_windows(self, by_network: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's highest-scoring window and its score: the network logit, or log odds before training."""
        text_ids = arrays.offsets_to_parent_indices(self._offsets)
        scores = np.empty(len(self._windows))
        learned = [embedding.all_learned() for embedding in self._inputs]
        for fold in np.unique(self._folds):
            log_odds = [embedding.evidence_by_fold[fold] for embedding in self._inputs]
            vectors = np.vstack(
                [channels for pair in zip(log_odds, learned) for channels in pair]
            )
            in_fold = self._folds[text_ids] == fold
            windows = self._windows[in_fold]
            scores[in_fold] = (
                _compute_logits(self._weights, vectors, windows)
                if by_network
                else sum(log_odds)[windows].max(axis=1)
            )
        top_indices = np.lexsort((scores, text_ids))[self._offsets[1:] - 1]
        return self._windows[top_indices], scores[top_indices]

    def _draw(
        self, texts: np.ndarray, sample_weights: np.ndarray, count: int
    ) -> np.ndarray:
        return self._random.choice(
            texts, count, p=sample_weights[texts] / sample_weights[texts].sum()
        )

    def _varied(self, windows: np.ndarray, clean_windows: np.ndarray) -> np.ndarray:
        """Pad about half the windows with clean words and rotate them, so length and position do not leak the label."""
        padded = np.where(windows == self._empty_word, clean_windows, windows)
        positions = (
            np.arange(WINDOW_WORDS)
            + self._random.integers(WINDOW_WORDS, size=(len(windows), 1))
        ) % WINDOW_WORDS
        return np.where(
            self._random.random((len(windows), 1)) < 0.5,
            np.take_along_axis(padded, positions, 1),
            windows,
        )

    def _step(
        self, texts: np.ndarray, windows: np.ndarray, learning_rate: float
    ) -> None:
        words, inverse = np.unique(windows.T, return_inverse=True)
        inverse = inverse.reshape(windows.T.shape)
        learned = [embedding.learned(words) for embedding in self._inputs]
        channels = []
        for embedding, (vectors, _) in zip(self._inputs, learned):
            channels += [
                embedding.evidence_by_fold[self._folds[texts], windows.T],
                *vectors[:, inverse],
            ]
        inputs = np.stack(channels, axis=1)
        keep_mask = self._random.random(len(texts)) >= _WORD_DROPOUT
        inputs[:, :_EMBEDDING_DIM] *= keep_mask
        inputs += _INPUT_NOISE * self._random.standard_normal(inputs.shape, np.float32)
        logits, backward = recurrent.forward(self._weights, inputs, learn=True)
        gradients, d_inputs = backward(
            (recurrent.sigmoid(logits) - self._toxic[texts]) / len(texts)
        )
        self._optimiser.step(gradients, learning_rate)
        d_inputs[:, :_EMBEDDING_DIM] *= keep_mask
        for (_, apply_gradient), d_channels in zip(
            learned, np.split(d_inputs.swapaxes(0, 1), len(learned))
        ):
            apply_gradient(
                np.stack(
                    [
                        np.bincount(inverse.ravel(), d_channel.ravel())
                        for d_channel in d_channels[1:]
                    ]
                )
            )

    def run(self) -> ToxicityModel:
        """Train and return the model."""
        toxic_ids = np.flatnonzero(self._toxic)
        clean_ids = np.flatnonzero(~self._toxic)
        if not len(toxic_ids):
            self._weights["value"][:], self._weights["bias"][:] = 0, -np.log(
                len(clean_ids) + 1
            )
        for epoch in range(_EPOCHS if len(toxic_ids) else 0):
            windows, logits = self._worst_windows(by_network=epoch > 0)
            errors = np.abs(recurrent.sigmoid(logits) - self._toxic)
            for _ in range(_STEPS_PER_EPOCH):
                toxic_sample = self._draw(
                    toxic_ids, errors + _TOXIC_CHANCE, _TOXIC_PER_STEP
                )
                clean_sample = self._draw(
                    clean_ids, errors + _CLEAN_CHANCE, _CLEAN_PER_STEP
                )
                batch_ids = np.concatenate([toxic_sample, clean_sample, clean_ids[-1:]])
                augmented = self._varied(
                    windows[batch_ids],
                    windows[self._random.choice(clean_ids, len(batch_ids))],
                )
                self._step(batch_ids, augmented, _NETWORK_RATE * (1 - epoch / _EPOCHS))
        embeddings = self._inputs
        return ToxicityModel(
            [emb.vocabulary for emb in embeddings],
            [emb.table() for emb in embeddings],
            self._weights,
        )


def fit(texts: pa.Array, is_toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Train on texts with boolean toxicity labels. Every batch includes the empty text as a clean example.

    If there are no toxic examples, the model gives every text the same low score.
    """
    return _Trainer(
        pa.concat_arrays([texts, pa.array([""], texts.type)]),
        np.append(is_toxic, False),
        seed,
    ).run()
