"""Classify text as toxic or non-toxic by comparing how well two zstandard dictionaries compress its windows.

Toxic content is usually a few words in otherwise normal prose, so its compression gain is smaller than the random
variation between two dictionaries. Two preprocessing steps amplify the signal. Each word is replaced by a
fixed-width hash, so only whole words match and word length has no effect. Each dictionary is also trained only on
the words that are distinctive of its class.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from stockyard.llm.documents import text_bytes, with_struct_fields
from stockyard.llm.tasks import map_adjacent_groups, map_values

# Maps ASCII punctuation and control characters to spaces.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_WORD_HASH_BYTES = 8
# Makes every window compressible, so that even a single match affects the compressed size.
_PADDING_PREFIX = bytes(32)
_COMPRESSION_LEVEL = 5
# Minimum frequency ratio and log-likelihood ratio for a word to be distinctive of a class.
_TYPICAL_RATIO, _TYPICAL_EVIDENCE = 10, 9
# Thresholds searched during calibration, in bytes saved per window.
_CANDIDATE_THRESHOLDS = range(1, 9)

_MODEL_SCHEMA = "toxic binary, ordinary binary, window_words int, threshold int, weights array<double>"


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class compression dictionaries, the savings threshold for toxic windows, and logistic regression weights."""

    toxic: bytes
    ordinary: bytes
    window_words: int
    threshold: int = 1
    weights: tuple[float, float, float] = (0, 0, 0)

    def saving_meter(self) -> Callable[[bytes], np.ndarray]:
        """Return a function mapping word hashes to the bytes saved per window by using the toxic dictionary."""
        compress_toxic = _make_compressor(self.toxic)
        compress_ordinary = _make_compressor(self.ordinary)
        window_bytes = self.window_words * _WORD_HASH_BYTES

        def compute_savings(hashes: bytes) -> np.ndarray:
            windows = (
                _PADDING_PREFIX + hashes[start : start + window_bytes]
                for start in range(0, len(hashes), window_bytes)
            )
            return np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ],
                int,
            )

        return compute_savings

    def scorer(self) -> Callable[[bytes], tuple[float, int, int]]:
        """Return a function mapping a text to its score, window count and toxic window count."""
        compute_savings = self.saving_meter()
        weights = np.array(self.weights)

        def score(text: bytes) -> tuple[float, int, int]:
            savings = compute_savings(_hash_words(text))
            probability = (
                _sigmoid(weights @ _build_features(savings, self.threshold))
                if len(savings)
                else 0
            )
            return (
                float(probability),
                len(savings),
                np.count_nonzero(savings >= self.threshold),
            )

        return score


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic: int = 2000,
    max_ordinary: int = 6000,
    max_example_bytes: int = 32_768,
    window_words: int = 24,
    dictionary_bytes: int = 65_536,
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents that have a label (`doc_id`, `toxic` 0 or 1).

    Texts of up to `max_example_bytes` are sampled by id hash, with at most `max_toxic` and `max_ordinary` examples in
    the two classes. Null labels and ids are ignored, an id with conflicting labels is toxic, and an id with multiple
    texts contributes one of them. If either class has no examples, no text scores above 0.5.

    Fitting needs several times the sample size in memory, so it runs in a task and only the model is collected.
    """
    texts = docs.select("doc_id", text_bytes().alias("text")).filter(
        F.length("text").between(1, max_example_bytes)
    )
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts, "doc_id", "left_semi")
    )
    toxic, ordinary = (
        valid_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
        for label, max_examples in ((1, max_toxic), (0, max_ordinary))
    )
    grouped = texts.join(F.broadcast(toxic.union(ordinary)), "doc_id").groupBy(
        "doc_id", "toxic"
    )
    sample = (
        grouped.agg(F.min("text").alias("text"))
        .withColumn("model", F.lit(0))
        .repartition(1)
    )

    def fit(rows: Iterator[dict]) -> Iterator[tuple]:
        hashed_sample = sorted(
            (row["doc_id"], row["toxic"], _hash_words(row["text"])) for row in rows
        )
        yield astuple(_fit_model(hashed_sample, window_words, dictionary_bytes))

    model_rows = map_adjacent_groups(
        sample, ["model"], lambda: fit, _MODEL_SCHEMA
    ).collect()
    if not model_rows:
        return _fit_model([], window_words, dictionary_bytes)
    (row,) = model_rows
    return ToxicityModel(
        bytes(row.toxic),
        bytes(row.ordinary),
        row.window_words,
        row.threshold,
        tuple(row.weights),
    )


def _fit_model(
    sample: list[tuple[int, int, bytes]], window_words: int, dictionary_bytes: int
) -> ToxicityModel:
    """Fit a model on (id, label, word hashes) tuples sorted by id."""
    sample = [
        row
        for row, is_novel in zip(
            sample, _flag_novel_examples([hashes for _, _, hashes in sample])
        )
        if is_novel
    ]
    examples = [hashes for _, _, hashes in sample]
    is_toxic = np.array([label for _, label, _ in sample], bool)
    toxic, ordinary = (
        [hashes for _, label, hashes in sample if label == class_label]
        for class_label in (1, 0)
    )
    if not toxic or not ordinary:
        return ToxicityModel(_PADDING_PREFIX, _PADDING_PREFIX, window_words)
    model = ToxicityModel(
        _train_dictionary(
            _extract_distinctive_excerpts(toxic, ordinary), dictionary_bytes
        ),
        _train_dictionary(
            _extract_distinctive_excerpts(ordinary, toxic), dictionary_bytes
        ),
        window_words,
    )
    return _calibrate_model(model, examples, is_toxic)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, cutoff: float = 0.7
) -> DataFrame:
    """Add `score` (0 to 1), `n_windows`, `n_toxic_windows` and `predicted` (1 if `score` is at least `cutoff`).

    The score depends only on the text, which is never truncated. A text that is null or has no words scores 0.
    """
    # The dictionaries are bounded in size, so the model is serialized in the task closure.
    scores = map_values(
        text_bytes(),
        model.scorer,
        "score double, n_windows bigint, n_toxic_windows bigint",
    )
    scored = with_struct_fields(docs, scores, ["score", "n_windows", "n_toxic_windows"])
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, cutoff: float = 0.7) -> DataFrame:
    """Return the rows that score below `cutoff`, preserving the input columns."""
    wrapped = docs.select("text", F.struct("*").alias("row"))
    return (
        score_toxicity(wrapped, model, cutoff).filter("predicted = 0").select("row.*")
    )


def _hash_words(text: bytes) -> bytes:
    words = (
        text.decode(errors="replace")
        .casefold()
        .encode()
        .translate(_BYTE_NORMALIZATION_TABLE)
        .split()
    )
    return b"".join(map(xxh3_64_digest, words))


def _to_hash_array(hashes: bytes) -> np.ndarray:
    return np.frombuffer(hashes, np.uint64)


def _flag_novel_examples(examples: Sequence[bytes]) -> list[bool]:
    """Flag examples whose word trigrams are mostly unseen so far. Duplicates would make all their words distinctive."""
    if not examples:
        return []
    trigrams = [
        np.unique(words + 3 * np.roll(words, 1) + 5 * np.roll(words, 2))
        for words in map(_to_hash_array, examples)
    ]
    sizes = np.array([len(hashes) for hashes in trigrams])
    first_indices = np.unique(np.concatenate(trigrams), return_index=True)[1]
    return list(
        2
        * np.bincount(
            np.searchsorted(sizes.cumsum(), first_indices, "right"),
            minlength=len(sizes),
        )
        > sizes
    )


def _extract_distinctive_excerpts(
    examples: Sequence[bytes], other_examples: Sequence[bytes]
) -> list[bytes]:
    """Filter each example to the words that are significantly more frequent in its class than in the other."""
    class_words, other_words = (
        np.concatenate([np.unique(_to_hash_array(hashes)) for hashes in corpus])
        for corpus in (examples, other_examples)
    )
    vocabulary, class_freqs = np.unique(class_words, return_counts=True)
    other_words.sort()
    other_freqs = np.searchsorted(other_words, vocabulary, "right") - np.searchsorted(
        other_words, vocabulary
    )
    expected = (
        (class_freqs + other_freqs)
        * len(class_words)
        / (len(class_words) + len(other_words))
    )
    log_likelihood_ratio = class_freqs * np.log(
        class_freqs / expected
    ) + other_freqs * np.log(
        np.maximum(other_freqs, 1) / (class_freqs + other_freqs - expected)
    )
    is_distinctive = (
        class_freqs / len(class_words)
        >= _TYPICAL_RATIO * other_freqs / len(other_words)
    ) & (log_likelihood_ratio >= _TYPICAL_EVIDENCE)
    excerpts = (
        words[is_distinctive[np.searchsorted(vocabulary, words)]]
        for words in map(_to_hash_array, examples)
    )
    return [excerpt.tobytes() for excerpt in excerpts if len(excerpt)]


def _train_dictionary(excerpts: list[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, or use the raw excerpts if they fit in `size` or are too few to train on."""
    raw_content = _PADDING_PREFIX + b"".join(excerpts) + _PADDING_PREFIX
    if len(raw_content) <= size or len(excerpts) < 8:
        return raw_content[:size]
    return zstandard.train_dictionary(
        size,
        excerpts,
        k=32,
        d=_WORD_HASH_BYTES,
        split_point=1.0,
        level=_COMPRESSION_LEVEL,
    ).as_bytes()


def _make_compressor(dict_data: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=256,
        dict_size=len(dict_data),
        min_match=6,
        write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(dict_data)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _build_features(savings: np.ndarray, threshold: int) -> np.ndarray:
    """Return the intercept, log(1 + total savings of windows that reach `threshold`) and log(window count)."""
    return np.log([np.e, 1 + savings[savings >= threshold].sum(), len(savings)])


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _calibrate_model(
    model: ToxicityModel, examples: Sequence[bytes], is_toxic: np.ndarray
) -> ToxicityModel:
    """Fit a logistic regression per candidate threshold by Newton's method, and keep the lowest log loss."""
    savings = list(map(model.saving_meter(), examples))
    l2_penalty = 0.1
    fits = []
    for threshold in _CANDIDATE_THRESHOLDS:
        features = np.array(
            [_build_features(example_savings, threshold) for example_savings in savings]
        )
        weights = np.zeros(3)
        for _ in range(30):
            probabilities = _sigmoid(features @ weights)
            hessian = (
                features.T * probabilities * (1 - probabilities)
            ) @ features + l2_penalty * np.eye(3)
            weights += np.linalg.solve(
                hessian, features.T @ (is_toxic - probabilities) - l2_penalty * weights
            )
        loss = np.logaddexp(0, np.where(is_toxic, -1, 1) * (features @ weights)).sum()
        fits.append((loss, threshold, tuple(weights.tolist())))
    _, threshold, weights = min(fits)
    return replace(model, threshold=threshold, weights=weights)
