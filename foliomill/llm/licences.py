"""Licence notice detection in pure Spark SQL, using a positional inverted index of rare words.

The texts are read once, and only words that occur in a template are materialized. A first pass over
that data computes each word's document frequency. Each template is then indexed by its anchor: the
rarest word of its key phrases, which every match must contain. A second pass finds the anchors in
each document, aligns the template's other postings relative to the anchor, and verifies the key
phrases. The index is only as large as the templates and is embedded in the query plan as a literal,
so documents are never shuffled.
"""

import json
import math
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.llm.licence_templates import BASE_PHRASES, NOTICES, Template
from foliomill.storage.workspace import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Case-insensitive equivalent, written so that Java needs only one check for most characters.
_JAVA_WORD_PATTERN = r"[\p{Alnum}\x{80}-\x{10FFFF}]+"
# The only letters that ``lower`` can map into or out of ASCII (the last two in a Turkish locale).
_CASE_FOLD_SUBSTITUTIONS = {"\N{KELVIN SIGN}": "�", "İ": "�", "I": "i"}
# Replaces out-of-vocabulary words. It cannot collide with template words, which are all lowercase.
_OOV_PLACEHOLDER = "X"
_INDEX_SCHEMA = """map<string, array<struct<
    template: int, label: string, anchor: int, slack: int,
    postings: array<struct<word: string, offset: int, idf: double>>,
    phrases: array<struct<words: array<string>, offset: int>>>>>"""

_ALIGNMENTS_SQL = """
    flatten(transform(
        filter(
            IF(size(rare) = 0, array(), sequence(0, size(words) - 1)),
            at -> array_contains(rare, words[at])),
        at -> transform(
            postings_of[words[at]], entry -> struct(entry, at - entry.anchor AS start))))
"""
_VERIFY_ALIGNMENTS_SQL = """
    filter(alignments, it -> forall(it.entry.phrases, phrase -> exists(
        sequence(
            it.start + phrase.offset - it.entry.slack, it.start + phrase.offset + it.entry.slack),
        at -> IF(at < 0, false, slice(words, at + 1, size(phrase.words)) = phrase.words))))
"""
_SCORE_ALIGNMENTS_SQL = """
    transform(alignments, it -> named_struct(
        'word', bigint(greatest(it.start, 0)),
        'template', it.entry.template,
        'label', it.entry.label,
        'score', aggregate(it.entry.postings, 0D, (found, posting) -> found + IF(
            exists(
                sequence(-it.entry.slack, it.entry.slack),
                shift -> get(words, it.start + posting.offset + shift) <=> posting.word),
            posting.idf, 0D)) / aggregate(it.entry.postings.idf, 0D, (all, idf) -> all + idf)))
"""


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = (*BASE_PHRASES, *NOTICES),
    min_score: float = 0.7,
    slack: int = 3,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and licence ``matches``, sorted by start position.

    A match has its zero-based start ``word``, its ``template`` index, its ``label`` and its
    ``score``: the IDF-weighted fraction of template words found within ``slack`` words of their
    expected position. It must reach ``min_score`` and contain all key phrases. Words are runs of
    letters, digits and non-ASCII characters, with A to Z lowercased.

    Null and empty texts have no words and no matches. Each row is scanned in full and independently,
    regardless of its id. Other columns are ignored, and empty input produces empty output.
    """
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    masked = materialize(_mask_non_template_words(docs, templates, vocabulary))
    index = _build_inverted_index(templates, _compute_idf(masked, vocabulary), slack)
    aligned = (
        masked.withColumn("words", _tokenize_column("outline"))
        .withColumn("rare", F.array_intersect("words", _json_literal(list(index))))
        .withColumn("postings_of", _json_literal(index, _INDEX_SCHEMA))
        .withColumn("alignments", F.expr(_ALIGNMENTS_SQL))
        .withColumn("alignments", F.expr(_VERIFY_ALIGNMENTS_SQL))
    )
    matches = F.array_sort(
        F.filter(
            F.expr(_SCORE_ALIGNMENTS_SQL), lambda match: match["score"] >= min_score
        )
    )
    return aligned.select("doc_id", "n_words", matches.alias("matches"))


def _mask_non_template_words(
    docs: DataFrame, templates: Sequence[Template], vocabulary: list[str]
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, template words found (``held``) and masked text (``outline``).

    The masked text keeps template words in position and replaces every other word with a
    placeholder. It is empty unless the text contains all key phrase words of at least one template,
    since no match is possible otherwise.
    """
    required_words = [
        _tokenize(" ".join(_key_phrases(template))) for template in templates
    ]
    may_match = F.exists(
        _json_literal(required_words, "array<array<string>>"),
        lambda words: F.forall(words, lambda word: F.array_contains("held", word)),
    )
    masked_words = F.transform(
        "words", lambda word: F.when(word.isin(vocabulary), word)
    )
    lowercased = _lowercase_ascii(F.coalesce("text", F.lit("")), vocabulary)
    tokenized = docs.select("doc_id", _tokenize_column(lowercased).alias("words"))
    return tokenized.withColumn(
        "held", F.array_intersect("words", _json_literal(vocabulary))
    ).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "held",
        F.when(may_match, F.array_join(masked_words, " ", _OOV_PLACEHOLDER))
        .otherwise("")
        .alias("outline"),
    )


def _key_phrases(template: Template) -> Sequence[str]:
    return template.key_phrases or [template.text]


def _tokenize(text: str) -> list[str]:
    return re.findall(
        _WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _tokenize_column(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(_JAVA_WORD_PATTERN), 0)


def _lowercase_ascii(text: Column, vocabulary: list[str]) -> Column:
    """Lowercase A to Z. Other letters in out-of-vocabulary words may also change.

    ``lower`` is several times faster than ``translate``, but it also changes non-ASCII letters.
    That only matters if the vocabulary contains such letters.
    """
    if not all(map(str.isascii, vocabulary)):
        return F.translate(text, ascii_uppercase, ascii_lowercase)
    for letter, replacement in _CASE_FOLD_SUBSTITUTIONS.items():
        text = F.replace(text, F.lit(letter), F.lit(replacement))
    return F.lower(text)


def _json_literal(value: object, data_type: str = "array<string>") -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _compute_idf(masked: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute the inverse document frequency of each template word across all documents."""
    # Append an empty-string sentinel to every document, so its count is the number of documents.
    words = F.array_append("held", "")
    counts = dict(
        masked.select(F.explode(words).alias("word")).groupBy("word").count().collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _build_inverted_index(
    templates: Sequence[Template], idf: dict[str, float], slack: int
) -> dict[str, list]:
    index: dict[str, list] = {}
    for template_id, template in enumerate(templates):
        words = _tokenize(template.text)
        phrases = [_placed(phrase, words) for phrase in _key_phrases(template)]
        required_offsets = [
            p["offset"] + i for p in phrases for i in range(len(p["words"]))
        ]
        anchor = max(required_offsets, key=[idf[word] for word in words].__getitem__)
        postings = [
            {"word": word, "offset": i, "idf": idf[word]}
            for i, word in enumerate(words)
        ]
        index.setdefault(words[anchor], []).append(
            {
                "template": template_id,
                "label": template.label,
                "anchor": anchor,
                "slack": slack if template.key_phrases else 0,
                "postings": postings,
                "phrases": phrases,
            }
        )
    return index


def _placed(phrase: str, template_words: list[str]) -> dict:
    words = _tokenize(phrase)
    for offset in range(len(template_words)):
        if words and template_words[offset : offset + len(words)] == words:
            return {"words": words, "offset": offset}
    raise ValueError(f"The key phrase {phrase!r} is not in its template")
