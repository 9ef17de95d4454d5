"""Licence notice detection using a trained paragraph classifier.

A logistic regression over word unigrams and bigrams classifies each paragraph as a licence family
or as "unknown", whose probability is calibrated on held-out examples. Each prediction is then
checked against its family's templates. Paragraphs that contain a notice are rescanned by sentence
and by line to detect additional families.

The corpus has no licence labels, so training examples are generated by augmenting the templates:
dropping, replacing and adding words. Hard negatives, mentions without a grant and scrambled
templates make up the unknown class.
"""

import random
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, pairwise, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from topcut.llm import license_texts
from topcut.llm.corpus import lengths_to_offsets, make_chunked_udf
from topcut.llm.learning import fit_logistic, log_softmax

UNKNOWN_FAMILY = "unknown"
CONFIRMATION_THRESHOLD = 0.7
EXAMPLES_PER_FAMILY = 150
CALIBRATION_FRACTION = 0.3

WORD_PATTERN = re.compile(r"[^\W_]+")
# Split only at lines that end a sentence or have no words, so line-wrapped notices stay intact.
PARAGRAPH_BREAK_PATTERN = re.compile(
    r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[^\w\n]*\n))"
)
# Punctuation before a digit, as in "v. 2.0", is not a sentence boundary.
SENTENCE_PATTERN = re.compile(r"\S.*?(?:[.!?](?=\s+[^\s\d])|\Z)", re.DOTALL)
LINE_PATTERN = re.compile(r"\S.*")

NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "family": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "probability": pa.float64(),
            "template_match": pa.float64(),
            "confirmed": pa.bool_(),
        }
    )
)

_PLACEHOLDER_TOKEN = "_"
_MASKED_ALTERNATIVE_PATTERN = re.compile(
    rf"(?<!{_PLACEHOLDER_TOKEN} )(?:{_PLACEHOLDER_TOKEN} )+(?:(?:and|or) )+"
)

type Words = list[str]
type Template = dict[tuple[str, str], float]


def build_standard_templates() -> dict[str, list[str]]:
    """Return each family's clauses plus every grant template filled in with each of its names."""
    names = license_texts.LICENSE_NAMES
    clauses = license_texts.CLAUSES
    grants = license_texts.GRANT_TEMPLATES
    return {
        family: clauses.get(family, [])
        + [grant.format(name) for grant, name in product(grants, names.get(family, []))]
        for family in names | clauses
    }


@dataclass(frozen=True)
class NGrams:
    """Feature indices for unigrams and bigrams. Index 0 means out of vocabulary and is ignored."""

    words: dict[str, int]
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[Words]) -> "NGrams":
        word_ids = {
            word: idx for idx, word in enumerate(dict.fromkeys(chain(*texts)), 1)
        }
        bigram_ids = np.zeros((len(word_ids) + 1,) * 2, np.int32)
        for idx, (a, b) in enumerate(
            dict.fromkeys(chain(*map(pairwise, texts))), len(bigram_ids)
        ):
            bigram_ids[word_ids[a], word_ids[b]] = idx
        return cls(word_ids, bigram_ids)

    @property
    def size(self) -> int:
        return len(self.pairs) + np.count_nonzero(self.pairs)

    def cells(self, paragraphs: Sequence[Words]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse binary paragraph-by-feature matrix as sorted row and column indices."""
        word_ids = np.fromiter(
            map(self.words.get, chain(*paragraphs), repeat(0)), np.int64
        )
        rows = np.repeat(np.arange(len(paragraphs)), list(map(len, paragraphs)))
        bigram_ids = self.pairs[word_ids[:-1], word_ids[1:]] * (rows[:-1] == rows[1:])
        rows = np.concatenate([rows, rows[:-1]])
        features = np.concatenate([word_ids, bigram_ids])
        cells = np.sort((rows << 32 | features)[features > 0])
        cells = cells[np.diff(cells, prepend=-1) > 0]
        return cells >> 32, cells & 0xFFFFFFFF


@dataclass(frozen=True)
class LicenseModel:
    """A licence classifier with the weighted bigrams of each template. Class 0 is "unknown"."""

    classes: list[str]
    n_grams: NGrams
    weights: np.ndarray
    templates: dict[str, list[Template]]

    def probabilities(self, paragraphs: Sequence[Words]) -> np.ndarray:
        """Return the class probabilities, one row per paragraph."""
        return np.exp(
            log_softmax(_compute_logits(paragraphs, self.n_grams, self.weights))
        )

    def template_match(self, family: str, words: Words) -> float:
        """Return the highest weighted bigram coverage of any of the family's templates."""
        bigrams = set(pairwise(words))
        return max(
            _compute_template_coverage(template, bigrams)
            for template in self.templates[family]
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the licence notices detected in each text."""
        paragraphs_by_text = [
            PARAGRAPH_BREAK_PATTERN.split(text or "") for text in texts.to_pylist()
        ]
        paragraphs = list(chain(*paragraphs_by_text))
        words = list(map(_tokenize_text, paragraphs))
        probabilities = self.probabilities(words)
        predictions = probabilities.argmax(axis=1)

        paragraph_offsets = lengths_to_offsets(list(map(len, paragraphs_by_text)))
        char_offsets = lengths_to_offsets(
            [len(paragraph) + 1 for paragraph in paragraphs]
        )
        notices = [[] for _ in paragraphs_by_text]
        for idx in np.flatnonzero(predictions):
            row = np.searchsorted(paragraph_offsets, idx, "right") - 1
            start = (
                char_offsets[idx + 1]
                - char_offsets[paragraph_offsets[row]]
                - 1
                - len(paragraphs[idx].lstrip())
            )
            end = start + len(paragraphs[idx].strip())
            family = self.classes[predictions[idx]]
            probability = float(probabilities[idx].max())
            coverage = self.template_match(family, words[idx])
            notices[row].append(
                (
                    family,
                    start,
                    end,
                    probability,
                    coverage,
                    coverage >= CONFIRMATION_THRESHOLD,
                )
            )
            seen_families = {family} if coverage >= CONFIRMATION_THRESHOLD else set()
            notices[row].extend(
                self._other_notices(paragraphs[idx].strip(), start, seen_families)
            )
        return pa.array(notices, NOTICES_TYPE)

    def _other_notices(
        self, paragraph: str, offset: int, seen_families: set[str]
    ) -> Iterator[tuple]:
        """Yield a notice per additional family at its first confirming sentence, or else line."""
        passages, seen_families = {}, set(seen_families)
        sentences = list(SENTENCE_PATTERN.finditer(paragraph))
        for match in chain(
            sentences, *(LINE_PATTERN.finditer(paragraph, *s.span()) for s in sentences)
        ):
            passages.setdefault(match[0].rstrip(), offset + match.start())
        for passage, start in passages.items():
            for family, probability, coverage in self._confirmed(
                _tokenize_text(passage)
            ):
                if family not in seen_families:
                    seen_families.add(family)
                    yield family, start, start + len(
                        passage
                    ), probability, coverage, True

    def _confirmed(self, words: Words) -> Iterator[tuple[str, float, float]]:
        """Yield confirmed families by repeatedly masking the top prediction and reclassifying."""
        remaining = words
        while (probabilities := self.probabilities([remaining])[0]).argmax():
            family, bigrams = self.classes[probabilities.argmax()], set(
                pairwise(remaining)
            )
            template = max(
                self.templates[family],
                key=lambda t: (_compute_template_coverage(t, bigrams), len(t)),
            )
            coverage = _compute_template_coverage(template, bigrams)
            max_weight = max(template.values(), default=0)
            # Related families share most of their wording, so also require one of the template's
            # rarest bigrams.
            if coverage >= CONFIRMATION_THRESHOLD and max_weight in map(
                template.get, bigrams
            ):
                yield family, float(probabilities.max()), coverage
                # Restart with this family masked, so previously unconfirmed families are retried.
                if (masked := self._struck_out(template, words)) != words:
                    words = remaining = masked
                    continue
            if (masked := self._struck_out(template, remaining)) == remaining:
                return
            remaining = masked

    def _struck_out(self, template: Template, words: Words) -> Words:
        """Mask the spans that match the template and contain its highest-weighted matched bigrams.

        Wording common to most families is preserved, since one "licensed under" may grant several
        licences. A licence name that follows "and" or "or" takes the place of the masked span.
        """
        weights = [template.get(bigram, 0) for bigram in pairwise(words)]
        masked = list(words)
        max_weight = max(weights, default=0)
        for is_match, indices in groupby(
            range(len(weights)), lambda idx: weights[idx] > 0
        ):
            span = list(indices)
            if is_match and any(weights[idx] == max_weight for idx in span):
                masked[span[0] : span[-1] + 2] = [_PLACEHOLDER_TOKEN] * (len(span) + 1)
        for idx, weight in enumerate(weights):
            if 0 < weight < 2 / len(self.templates):
                masked[idx : idx + 2] = words[idx : idx + 2]
        return _MASKED_ALTERNATIVE_PATTERN.sub("", " ".join(masked)).split()


def fit_licenses(
    templates: Mapping[str, Sequence[str]] | None = None,
    examples_per_family: int = EXAMPLES_PER_FAMILY,
    seed: int = 0,
) -> LicenseModel:
    """Train a classifier on each family's templates and `examples_per_family` variants of them."""
    tokenized_templates = {
        family: list(map(_tokenize_text, notices))
        for family, notices in (templates or build_standard_templates()).items()
    }
    classes = [UNKNOWN_FAMILY, *tokenized_templates]
    rng = random.Random(seed)
    n_grams = NGrams.of(
        [*chain(*tokenized_templates.values()), *_build_negative_examples()]
    )

    exact_examples = [
        (words, label)
        for label, notices in enumerate(tokenized_templates.values(), 1)
        for words in notices
    ]
    examples, labels = zip(
        *exact_examples,
        *_generate_examples(tokenized_templates, examples_per_family, rng),
    )
    features = np.zeros((len(examples), n_grams.size), np.float32)
    features[n_grams.cells(examples)] = 1
    weights, _ = fit_logistic(
        features, np.array(labels), np.ones(len(labels)), penalty=0.1
    )

    examples, labels = zip(
        *_generate_examples(
            tokenized_templates, round(CALIBRATION_FRACTION * examples_per_family), rng
        )
    )
    weights = _calibrate_weights(
        weights, _compute_logits(examples, n_grams, weights), np.array(labels)
    )

    # Downweight bigrams that many families use, such as "licensed under": they are weak evidence.
    family_counts = Counter(
        chain(
            *(
                set(chain(*map(pairwise, notices)))
                for notices in tokenized_templates.values()
            )
        )
    )
    weighted_templates = {
        family: [
            {bigram: 1 / family_counts[bigram] for bigram in pairwise(words)}
            for words in notices
        ]
        for family, notices in tokenized_templates.items()
    }
    return LicenseModel(
        classes, n_grams, weights.astype(np.float32), weighted_templates
    )


def scan_licenses(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Scan the full text and add `notices`, one per paragraph classified as a licence family.

    Each notice has the predicted `family`, the paragraph's zero-based `start` and `end` character
    offsets, the `probability`, a `template_match` score from 0 to 1, and whether that score
    `confirmed` the prediction. Ties go to the earliest class, with unknown first. Null or empty
    texts have no notices. Rows are scanned independently, without a shuffle, so null ids and
    duplicates pass through.

    Each paragraph's notice is followed by one for every additional family found in a sentence or
    line and confirmed by a template, with the `start` and `end` of that sentence or line.
    """
    scan_udf = make_chunked_udf(lambda: model.scan, from_arrow_type(NOTICES_TYPE))
    return documents.withColumn("notices", scan_udf("text"))


def _tokenize_text(text: str) -> Words:
    return WORD_PATTERN.findall(text.lower().replace("licenc", "licens"))


def _compute_template_coverage(
    template: Template, bigrams: set[tuple[str, str]]
) -> float:
    matched_weight = sum(
        weight for bigram, weight in template.items() if bigram in bigrams
    )
    return matched_weight / (sum(template.values()) or 1)


def _compute_logits(
    paragraphs: Sequence[Words], n_grams: NGrams, weights: np.ndarray
) -> np.ndarray:
    rows, features = n_grams.cells(paragraphs)
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    logits = np.tile(weights[-1], (len(paragraphs), 1))
    logits[rows[starts]] += np.add.reduceat(weights[features], starts)
    return logits


def _build_negative_examples() -> list[Words]:
    names = chain(*license_texts.LICENSE_NAMES.values())
    mentions = [
        template.format(name)
        for template, name in product(license_texts.MENTION_TEMPLATES, names)
    ]
    return list(map(_tokenize_text, [*license_texts.HARD_NEGATIVES, *mentions]))


def _generate_examples(
    tokenized_templates: Mapping[str, list[Words]], count: int, rng: random.Random
) -> Iterator[tuple[Words, int]]:
    """Yield `count` labelled examples for each family and for each kind of negative example."""
    template_words = list(chain(*chain(*tokenized_templates.values())))
    vocabulary = list(dict.fromkeys(template_words))

    def generate_noise(word_limit: int) -> Words:
        keep_probability = rng.random() * 0.6
        source = rng.choice([template_words, vocabulary])
        sampled_words = rng.choices(source, k=rng.randrange(word_limit))
        return [
            *chain(
                *(
                    [word] * (rng.random() < keep_probability) + [_PLACEHOLDER_TOKEN]
                    for word in sampled_words
                )
            )
        ]

    def augment(words: Words) -> Words:
        words = list(words)
        for _ in range(rng.randint(0, len(words) // 10)):
            idx = rng.randrange(len(words))
            words[idx : idx + rng.randint(0, 1)] = [_PLACEHOLDER_TOKEN] * rng.randint(
                0, 1
            )
        return generate_noise(12) + words + generate_noise(12)

    def generate_unknown_grant() -> Words:
        prefix, suffix = rng.choice(license_texts.GRANT_TEMPLATES).split("{}")
        name_suffix = rng.choice(
            ["", "License", "Public License", "License, Version 2.0"]
        )
        return [
            *_tokenize_text(prefix),
            _PLACEHOLDER_TOKEN,
            *_tokenize_text(name_suffix + suffix),
        ]

    negatives = _build_negative_examples()
    hard_negatives = list(map(_tokenize_text, license_texts.HARD_NEGATIVES))
    for _ in range(count):
        yield from (
            (augment(rng.choice(notices)), label)
            for label, notices in enumerate(tokenized_templates.values(), 1)
        )
        unknown_examples = (
            rng.choice(negatives),
            rng.choice(hard_negatives),
            generate_unknown_grant(),
        )
        yield from ((augment(words), 0) for words in unknown_examples)
        yield from ((generate_noise(word_limit), 0) for word_limit in (10, 40, 200))


def _calibrate_weights(
    weights: np.ndarray, logits: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Apply the temperature scaling and unknown-class bias that maximise held-out likelihood."""
    is_unknown = np.arange(logits.shape[1]) == 0

    def compute_log_likelihood(params: tuple[float, float]) -> float:
        inverse_temperature, bias = params
        log_probs = log_softmax(inverse_temperature * logits + bias * is_unknown)
        return log_probs[np.arange(len(labels)), labels].sum()

    inverse_temperature, bias = max(
        product(np.linspace(0.5, 2, 16), np.linspace(-3, 3, 25)),
        key=compute_log_likelihood,
    )
    weights = inverse_temperature * weights
    weights[-1] += bias * is_unknown
    return weights
