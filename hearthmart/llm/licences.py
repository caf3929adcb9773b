"""Detect licences in documents using the Dice coefficient over word bigrams.

A licence may be a whole text, a paragraph, a line or a single sentence, so each such passage is compared with
the templates. Dice is 2|A ∩ B| / (|A| + |B|), so to reach threshold t a template must have between t / (2 - t)
and (2 - t) / t times as many bigrams as the passage. Only templates that pass this length filter are compared.
A multi-paragraph template may also be embedded in other text, so wherever its prefix occurs, a span with
the template's word count is also treated as a passage.

The scan is one SQL expression per row, with no shuffles, joins or Python UDFs.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, flatten, from_json, lit, to_json

from hearthmart.llm.licence_templates import TEMPLATES
from hearthmart.llm.rows import let, pack_rows, unpack_rows
from hearthmart.operators.frames import filter_barrier

# Templates are inlined as literals in the query plan. This limit fits the full text of every common licence.
MAX_TEMPLATE_CHARS = 2_000_000

# A word is a sequence of letters and digits; a version number is a single token.
_WORD = r"r'[\p{L}\p{N}]++(?:\.\d++)*+'"
# A copyright mark with its years.
_COPYRIGHT = r"(?:copyright|©)[ (c)©]*+\d{4}(?:[-–, ]++\d++)*+"
_SEPARATOR = r"[;|]|\s[-–—]++\s"
# A full stop before a number, as in "v. 2", is not a sentence boundary.
_SENTENCE_END = r"r'[.!?] (?!\d)'"
_PARAGRAPH_END = r"r'\n[^\p{L}\p{N}\n]*+\n'"
_PREFIX_WORDS = 4


def _normalise_sql(text: str, templates: Sequence[tuple[str, str]]) -> str:
    """Build SQL that lowercases the text and strips copyright marks and holders, keeping the rest of the sentence.

    Holders end at a separator or the end of the sentence. They include commas only if a template prefix follows.
    """
    normalised = (
        (template or "").lower().replace("licence", "license")
        for _, template in templates
    )
    prefixes = {
        r"\W++".join(match.groups())
        for body in normalised
        if (match := re.search(r"(\w++)\W+(\w+)", body))
    }
    notice = rf"\b(?:{'|'.join(sorted(prefixes))})\b"
    holders = rf"(?:(?!{_SEPARATOR}|{_COPYRIGHT}|{notice})[^.\n])*+(?={notice})|(?:(?!{_SEPARATOR})[^.,\n])*+"
    lowercased = f"replace(lower(coalesce({text}, '')), 'licence', 'license')"
    return f"regexp_replace({lowercased}, r'{_COPYRIGHT}(?:{holders})', '')"


def _words_sql(text: str) -> str:
    return f"regexp_extract_all({text}, {_WORD}, 0)"


def _bigrams_sql(words: str) -> str:
    return f"transform(slice({words}, 2, size({words})), (word, i) -> xxhash64({words}[i], word))"


def _prefix_hash_sql(words: str, start: str) -> str:
    return f"xxhash64({', '.join(f'get({words}, {start} + {offset})' for offset in range(_PREFIX_WORDS))})"


def _build_template_literals(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[str, str, list[list[int]]]:
    """Build SQL literals for the array of template `licence` and `bigrams` structs and for the bigram vocabulary.

    The third return value holds the prefix hash and word count of each multi-paragraph template.
    """
    if sum(len(text or "") for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    templates_col = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    words = _words_sql(_normalise_sql("pair[1]", templates))
    bigrams = let("words", words, f"array_distinct({_bigrams_sql('words')})")
    span_spec = let(
        "words", words, f"array({_prefix_hash_sql('words', '0')}, size(words))"
    )
    templates_df = (
        spark.range(1)
        .select(templates_col.alias("given"))
        .selectExpr(
            f"transform(given, pair -> struct(pair[0] AS licence, {bigrams} AS bigrams)) AS templates",
            f"transform(filter(given, pair -> pair[1] RLIKE {_PARAGRAPH_END}), pair -> {span_spec}) AS extents",
        )
    )
    templates_hex, vocabulary, span_specs = templates_df.select(
        F.hex(to_json("templates")),
        array_distinct(flatten("templates.bigrams")),
        array_distinct("extents"),
    ).first()
    array_sql = f"from_json(string(X'{templates_hex}'), 'array<struct<licence: string, bigrams: array<bigint>>>')"
    return (
        array_sql,
        ", ".join(f"{bigram}L" for bigram in vocabulary) or "NULL",
        span_specs,
    )


def _candidate_spans_sql(words: str, span_specs: list[list[int]]) -> str:
    """Build SQL that extracts a template-length span of words wherever a prefix from `span_specs` occurs."""
    prefix_hashes = (
        ", ".join(f"{prefix_hash}L" for prefix_hash, _ in span_specs) or "NULL"
    )
    starts = f"filter(sequence(0, size({words})), i -> {_prefix_hash_sql(words, 'i')} IN ({prefix_hashes}))"
    matched = f"filter(from_json('{span_specs}', 'array<array<bigint>>'), extent -> extent[0] = {_prefix_hash_sql(words, 'i')})"
    return f"flatten(transform({starts}, i -> transform({matched}, extent -> slice({words}, i + 1, int(extent[1])))))"


def _passages_sql(text: str, span_specs: list[list[int]]) -> str:
    """Build SQL for the words of each sentence, each multi-part line, paragraph or text, and each candidate span."""
    sentences = (
        f"transform(split(line, {_SENTENCE_END}), sentence -> {_words_sql('sentence')})"
    )
    lines = rf"transform(split(paragraph, '\n'), line -> {sentences})"
    paragraphs = f"transform(split({text}, {_PARAGRAPH_END}), paragraph -> {lines})"
    doc_passages = f"concat(if(size(paragraphs) > 1, array(whole), array()), {_candidate_spans_sql('whole', span_specs)})"
    return let(
        "paragraphs",
        paragraphs,
        f"""concat(
            flatten(flatten(paragraphs)),
            transform(filter(flatten(paragraphs), sentences -> size(sentences) > 1), sentences -> flatten(sentences)),
            transform(filter(paragraphs, lines -> size(lines) > 1), lines -> flatten(flatten(lines))),
            {let("whole", "flatten(flatten(flatten(paragraphs)))", doc_passages)})""",
    )


def _best_match_sql(
    bigrams: str, templates: str, vocabulary: str, threshold: float
) -> str:
    """Build SQL for the `dice` and `licence` of a passage's best template, or null if none reaches the threshold."""
    min_ratio = f"{threshold / (2 - threshold) - 1e-12}D"
    # Only bigrams in the template vocabulary can overlap, so ordinary prose skips all comparisons.
    known_bigrams = (
        f"array_distinct(filter({bigrams}, bigram -> bigram IN ({vocabulary})))"
    )
    candidates = f"filter({templates}, template -> size(template.bigrams) BETWEEN n * {min_ratio} AND n / {min_ratio})"
    dice = "2 * size(array_intersect(template.bigrams, known)) / (n + size(template.bigrams))"
    scored = f"transform({candidates}, template -> struct({dice} AS dice, template.licence AS licence))"
    best = f"if(size(known) >= n * {min_ratio}, array_max(filter({scored}, found -> found.dice >= {threshold}D)), NULL)"
    return let(
        "known",
        known_bigrams,
        f"if(size(known) > 0, {let('n', f'size(array_distinct({bigrams}))', best)}, NULL)",
    )


def with_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add all `licences` detected anywhere in `text`, and the `licence` with the highest `dice` score.

    `templates` are (licence name, text) pairs; a licence may have several. Matching ignores case, punctuation,
    line breaks, comment markers and copyright holders. Each passage matches only its most similar
    template, and ties go to the licence name that sorts last.

    Every row is scanned independently and returned, regardless of ids or duplicates. If nothing matches, as with
    null or empty text, `licences` is empty and the other two columns are null. A template needs at least two
    words to match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    array_sql, vocabulary, span_specs = _build_template_literals(
        docs.sparkSession, templates
    )
    best = let(
        "bigrams",
        _bigrams_sql("words"),
        _best_match_sql("bigrams", array_sql, vocabulary, float(threshold)),
    )
    matches = f"array_compact(transform({_passages_sql(_normalise_sql('text', templates), span_specs)}, words -> {best}))"
    return unpack_rows(
        filter_barrier(pack_rows(docs, f"{matches} AS matches"), "matches"),
        licences="sort_array(array_distinct(matches.licence))",
        licence="array_max(matches).licence",
        dice="array_max(matches).dice",
    )
