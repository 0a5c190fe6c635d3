"""Information-theoretic sanitisation of personal data (PII).

Masking an address is not enough if a nearby word only ever occurs with that address. The protected entities are
the direct identifiers, and corpus statistics measure how much a term ``t`` discloses about an entity ``c``:

    disclosure = PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log(p(c))

Disclosure is 0 for an unrelated term and 1 for a term that uniquely identifies the entity. A term at or above the
threshold is generalised to its prefix, or removed if the prefix still discloses too much. Probabilities are
fractions of all documents. Terms are lowercased runs of letters and digits.

Any rare word can co-occur with an entity once by chance, so an absolute discount is subtracted from the
co-occurrence count of plain words. A term that appears with a capital or a digit in those documents may be a name
or a code, and is not discounted.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.llm.arrays import (
    TextBuffer,
    to_binary_array,
    changes,
    iter_chunks,
    run_indices,
    concat_ranges,
    find_true_runs,
)
from skillgrade.llm.corpus import select_id_and_text, read_corpus_table, store
from skillgrade.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from skillgrade.operators.groups import join_salted, with_group_totals
from skillgrade.operators.joins import fits_broadcast
from skillgrade.session import register_module_by_value
from skillgrade.sources.workspace import scoped

register_module_by_value(__name__)

_TERM = re.compile(r"[^\W_]+")
_STEM_LETTERS = 3
_TERMS_PER_FLUSH = 1 << 19
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_SPANS_DDL = "array<struct<kind: string, start: long, end: long>>"
_CONTENTS_SCHEMA = (
    "digest long, copies long, entities array<string>, terms array<string>, n_plain int"
)
# Every identifier contains one of these patterns, so texts without a match can skip the full scan.
_IDENTIFIER_PREFILTER = (
    r"@[A-Za-z0-9-]|[0-9]\.[0-9]+\.[0-9]|[0-9]([ -]?[0-9]){15}|\+[0-9]"
)


@scoped
def sanitise(
    docs: DataFrame,
    threshold: float = 0.9,
    discount: float = 0.9,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, the sanitised ``text``, its ``spans``, and a ``carried`` struct of the ``carry`` columns.

    Each span has a ``kind``, and ``start`` and ``end`` code point offsets into the original text. The kind is an
    identifier kind, ``generalised`` or ``removed``. A term co-occurs with an entity when a document contains both,
    and the pair is scored even if it occurs in only one text. A revealing term is masked throughout every document
    that contains the entity. Documents without an identifier are never changed. None of the scratch tables backing
    the result contains unmasked text.

    Null text is returned as empty. Overlapping spans are all reported but masked as one, using the kind of the
    earliest. Long texts are scanned in full, in linear time. Rows with a null ``doc_id`` are dropped, duplicate
    rows are each counted and returned, extra columns are ignored, and empty input returns no rows.
    """
    if not 0 <= discount < 1:
        raise ValueError("the discount must be at least 0 and less than one document")
    texts = select_id_and_text(docs, F.struct("doc_id", *carry).alias("carried"))
    has_identifier = F.arrow_udf(_has_identifier, "boolean")("text")
    pii_docs = store(
        texts.where(has_identifier).withColumn("digest", F.xxhash64("text")), "exposed"
    )
    distinct_texts = pii_docs.groupBy("digest", "text").agg(
        F.count("*").alias("copies")
    )
    contents = store(
        distinct_texts.mapInArrow(_extract_entities_and_terms, _CONTENTS_SCHEMA),
        "contents",
    )

    revealing_terms = store(
        _find_revealing_terms(texts, contents, threshold, discount), "risks"
    )
    sanitise_udf = F.arrow_udf(
        _sanitise_batch, f"struct<text: string, spans: {_SPANS_DDL}>"
    )
    masked = join_salted(pii_docs, revealing_terms, ["digest"], ["doc_id"], "left")
    masked = masked.withColumn("new", sanitise_udf("text", "terms")).select(
        "doc_id", "new.text", "new.spans", "carried"
    )
    clean = texts.where(~has_identifier).select(
        "doc_id", "text", F.array().cast(_SPANS_DDL).alias("spans"), "carried"
    )
    return clean.unionByName(store(masked, "masked"))


def _find_revealing_terms(
    texts: DataFrame, contents: DataFrame, threshold: float, discount: float
) -> DataFrame:
    """For each ``digest``, return the ``terms`` whose disclosure of any entity in that text reaches ``threshold``."""
    n_docs = max(texts.count(), 1)

    def can_reach_threshold(max_cooccurrence_col: str) -> Column:
        # Bound derived from the formula: a more frequent term misses the threshold even at maximum co-occurrence.
        return F.col("n_term") <= F.ceil(
            n_docs * F.pow(F.col(max_cooccurrence_col) / n_docs, threshold)
        )

    doc_terms = contents.select(
        "digest", "copies", "n_plain", F.posexplode("terms").alias("place", "term")
    )
    rare_terms = store(
        _term_counts(texts, doc_terms)
        .where(can_reach_threshold("n_exposed"))
        .drop("n_exposed"),
        "rare-terms",
    )
    classes = store(_entity_classes(contents), "entity-classes")
    pairs = (
        _join_on_term(doc_terms, rare_terms)
        .join(classes, "digest")
        .where(can_reach_threshold("n_entity"))
    )
    n_both = F.sum("copies") - discount * F.bool_and(
        F.col("place") < F.col("n_plain")
    ).cast("int")
    cooccurrences = pairs.groupBy("holders", "term", "n_entity", "n_term").agg(
        n_both.alias("n_both")
    )

    information_content = -F.log(F.col("n_entity") / n_docs)
    pmi = F.log(F.col("n_both") / F.col("n_term")) + information_content
    disclosure = F.coalesce(F.try_divide(pmi, information_content), F.lit(0.0))
    revealing = store(
        cooccurrences.where(disclosure >= threshold).select("holders", "term"),
        "revealing-pairs",
    )
    candidates = _join_on_term(
        doc_terms, store(revealing.select("term").distinct(), "revealing-terms")
    ).join(classes, "digest")
    matches = join_salted(candidates, revealing, ["holders", "term"], ["digest"])
    return matches.groupBy("digest").agg(F.collect_set("term").alias("terms"))


def _join_on_term(doc_terms: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join a lookup with one row per ``term``, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(lookup):
        return doc_terms.join(F.broadcast(lookup), "term")
    return join_salted(doc_terms, lookup, ["term"], ["digest"])


def _term_counts(texts: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """Count documents per ``term`` in ``doc_terms``: overall (``n_term``) and with an entity (``n_exposed``)."""
    vocabulary = store(
        doc_terms.groupBy("term").agg(F.sum("copies").alias("n_exposed")), "terms"
    )
    partial_counts = texts.select("text").mapInArrow(
        _partial_doc_frequencies, "term string, n_docs long"
    )
    if fits_broadcast(vocabulary):
        partial_counts = partial_counts.join(F.broadcast(vocabulary), "term", "semi")
    return (
        partial_counts.groupBy("term")
        .agg(F.sum("n_docs").alias("n_term"))
        .join(vocabulary, "term")
    )


def _entity_classes(contents: DataFrame) -> DataFrame:
    """Return the entity equivalence classes for each ``digest``.

    ``holders`` is a hash of the set of texts containing an entity, and ``n_entity`` is its document count. Entities
    in exactly the same texts have the same disclosure scores, so a long list of addresses is scored only once.
    """
    doc_entities = contents.select(
        "digest", "copies", F.explode("entities").alias("entity")
    )
    aggregations = {"n_entity": F.sum("copies"), "holders": F.bit_xor("digest")}
    totals = with_group_totals(
        doc_entities, ["entity"], aggregations, ["digest"], holders=F.bit_xor
    )
    return totals.select("digest", "holders", "n_entity").distinct()


def _has_identifier(texts: pa.Array) -> pa.Array:
    mask = pc.match_substring_regex(texts, _IDENTIFIER_PREFILTER).to_numpy(
        zero_copy_only=False
    )
    for row in np.flatnonzero(mask):
        mask[row] = any(find_identifiers(texts[row].as_py()))
    return pa.array(mask)


def _lowercase_terms(terms: list[str]) -> list[str]:
    return pc.utf8_lower(pa.array(terms, pa.string())).to_pylist()


def _stem(term: str) -> str:
    return f"{term[:_STEM_LETTERS]}*"


def _find_non_identifier_terms(
    text: str, identifiers: list[tuple]
) -> tuple[list[tuple[int, int]], list[str]]:
    """Return the spans and lowercased values of the terms that do not overlap an identifier."""
    identifier_mask = bytearray(len(text))
    for _, start, end, _ in identifiers:
        identifier_mask[start:end] = b"\1" * (end - start)
    spans = [
        match.span()
        for match in _TERM.finditer(text)
        if identifier_mask.find(1, *match.span()) < 0
    ]
    return spans, _lowercase_terms([text[start:end] for start, end in spans])


def _extract_entities_and_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract each text's distinct entities, terms and stems, tokenized as in ``_partial_doc_frequencies``.

    The first ``n_plain`` terms are those that appear in the text only as lowercase alphabetic words.
    """
    for chunk in iter_chunks(batches):
        entities, terms, n_plain = [], [], []
        for text in chunk["text"].to_pylist():
            raw_terms = set(_TERM.findall(text))
            non_plain = _with_stems(
                [term for term in raw_terms if not (term.islower() and term.isalpha())]
            )
            plain = _with_stems(list(raw_terms)) - non_plain
            entities.append(list({entity for *_, entity in find_identifiers(text)}))
            terms.append([*plain, *non_plain])
            n_plain.append(len(plain))
        lists = (
            pa.array(column, pa.list_(pa.string())) for column in (entities, terms)
        )
        columns = [
            chunk["digest"],
            chunk["copies"],
            *lists,
            pa.array(n_plain, pa.int32()),
        ]
        yield pa.record_batch(
            columns, ["digest", "copies", "entities", "terms", "n_plain"]
        )


def _with_stems(raw_terms: list[str]) -> set[str]:
    terms = _lowercase_terms(raw_terms)
    return {*terms, *map(_stem, terms)}


def _alphanumeric_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to a letter or digit."""
    mask = (
        ((data | 32) - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = (
        2 + (data[lead_offsets] >= 0xE0).astype(np.int64) + (data[lead_offsets] >= 0xF0)
    )
    chars = (
        to_binary_array(data[data >= 0x80], widths)
        .cast(pa.string())
        .dictionary_encode()
    )
    non_alnum = ~np.array(
        [char.isalnum() for char in chars.dictionary.to_pylist()], bool
    )[chars.indices.to_numpy()]
    mask[concat_ranges(lead_offsets[non_alnum], widths[non_alnum])] = False
    return mask


def _partial_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for terms and stems, flushing periodically to bound memory use."""
    partial_counts = []
    for chunk in iter_chunks(batches):
        texts = TextBuffer(chunk["text"])
        mask = _alphanumeric_mask(texts.data)
        starts, ends = find_true_runs(mask, texts.bounds)
        raw_terms = to_binary_array(texts.data[mask], ends - starts).dictionary_encode()
        terms = pc.utf8_lower(
            raw_terms.dictionary.cast(pa.string())
        ).dictionary_encode()
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms.dictionary, 0, _STEM_LETTERS), "*", ""
        )
        doc_indices = run_indices(texts.count(starts))
        codes = raw_terms.indices.to_numpy()
        for level in (terms, stems.dictionary_encode()):
            packed_keys = np.sort(doc_indices << 32 | level.indices.to_numpy()[codes])
            packed_keys = packed_keys[changes(packed_keys)]
            doc_indices = packed_keys >> 32
            codes = packed_keys & 0xFFFFFFFF
            partial_counts.append(
                pa.table({"term": level.dictionary, "n_docs": np.bincount(codes)})
            )
        if sum(map(len, partial_counts)) >= _TERMS_PER_FLUSH:
            yield from _merge_doc_frequencies(partial_counts)
            partial_counts = []
    if partial_counts:
        yield from _merge_doc_frequencies(partial_counts)


def _merge_doc_frequencies(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("term", use_threads=False)
        .aggregate([("n_docs", "sum")])
    )
    return totals.rename_columns(["term", "n_docs"]).to_batches()


def _sanitise_batch(texts: pa.Array, revealing_terms: pa.Array) -> pa.Array:
    rows = [
        _sanitise_text(text, set(terms or ()))
        for text, terms in zip(texts.to_pylist(), revealing_terms.to_pylist())
    ]
    return pa.array(
        rows, pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})
    )


def _sanitise_text(
    text: str, revealing_terms: set[str]
) -> tuple[str, list[tuple[str, int, int]]]:
    identifiers = list(find_identifiers(text))
    spans = [identifier[:3] for identifier in identifiers]
    if revealing_terms:
        spans += sorted(
            (
                (
                    "removed"
                    if len(term) <= _STEM_LETTERS or _stem(term) in revealing_terms
                    else "generalised"
                ),
                *span,
            )
            for span, term in zip(*_find_non_identifier_terms(text, identifiers))
            if term in revealing_terms
        )
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], (
                _stem(text[start:end]) if kind == "generalised" else f"[{kind.upper()}]"
            )
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]), spans


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a checksum of its identifier spans, and all masked spans."""
    return sanitise(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(_listed(_filter_spans_by_kind(*IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        _listed(F.col("spans")).alias("spans"),
    )
