"""Masking of PII and the terms that could re-identify it (Sánchez and Batet 2016).

Masking an address is not enough if the text still contains a surname that only co-occurs with that address. An
entity mentioned in a fraction p of the documents has information content -log p. The amount a term discloses is
their pointwise mutual information (PMI), log p(entity | term) - log p, estimated over the whole corpus.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    flatten,
    format_string,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    log,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from deedhouse.llm.arrays import (
    substring_from_blocks,
    hash_buckets,
    is_in_buckets,
    let,
    locate_matches,
    prefix_scan,
    split_text_blocks,
)
from deedhouse.llm.personal_data import (
    KINDS,
    EntityKind,
    find_entities,
    may_contain_entities,
)
from deedhouse.llm.rows import (
    nest_source_row,
    column,
    require_positive,
    restore_source_row,
)
from deedhouse.operators.joins import join_summary
from deedhouse.storage.scratch import snapshot, workspace

Generaliser = Callable[[Column], Column]

TERM_KIND = "term"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Matches a chunk of text without splitting a term. Words are located one passage at a time.
_PASSAGE_PATTERN = r"(?s).{1,4096}+[\p{L}\p{M}\p{N}]*+"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"
_ENTITY_COLUMNS = ("entity", "entity_rows", "longest")
_ROUNDING_TOLERANCE = 1e-9


def first_letters(term: Column) -> Column:
    """Generalise a term to its first three characters and a `*` wildcard. Return null for three characters or fewer."""
    return when(length(term) > 3, concat(substring(term, 1, 3), lit("*")))


def sanitise(
    documents: DataFrame,
    kinds: Sequence[EntityKind] = KINDS,
    max_disclosure: float = 0.9,
    min_texts: int = 1,
    generalise: Generaliser = first_letters,
    text_column: str = "text",
) -> DataFrame:
    """Sanitise each row's text and add `spans` with the `kind`, `start`, `end` and `replacement` of each change.

    Each entity is replaced with a label such as `<EMAIL>`. A term anywhere in a text that mentions the entity is
    unsafe if it discloses at least the fraction `max_disclosure` of the entity's information content. A word unique
    to one text discloses all of it, because counts cannot distinguish a surname from a word that is rare by chance.
    To keep both, raise `min_texts`, the number of distinct texts in which the term and entity must co-occur. An
    unsafe term is replaced with `generalise(term)`, or removed if that is null or also unsafe. Terms are runs of
    letters and digits, compared in lower case. Texts with no entities are left unchanged.

    Span offsets are code points in the original text, with `end` exclusive. Spans are sorted by start, then by
    `kinds` order. Null and empty texts have no spans. Every row counts towards the frequencies, and identical texts
    get identical results. Only the text column is inspected. Empty input returns an empty result.
    """
    require_positive(
        max_disclosure=max_disclosure, min_texts=min_texts, kinds=len(kinds)
    )
    texts = documents.select(column(text_column).alias("text"))
    with workspace(documents.sparkSession) as scratch:
        mentions = scratch.table(_distinct_candidate_texts(texts, kinds)).filter(
            size("entities") > 0
        )
        text_entities = scratch.table(_explode_entities_with_stats(mentions))
        cooccurrences = scratch.table(
            _meetings(mentions, text_entities, min_texts, generalise)
        )
        pair_counts = _cooccurrence_counts(
            cooccurrences, mentions, generalise
        ).unionByName(
            _per_text_cooccurrence_counts(mentions, text_entities, generalise)
        )
        pair_counts = pair_counts.filter(col("texts") >= min_texts)
        unsafe_pairs = scratch.table(
            _unsafe_pairs(pair_counts, texts, generalise, max_disclosure)
        )
        unsafe_forms = cooccurrences.join(unsafe_pairs, ["entity", "form"]).select(
            "text_key", "form"
        )
        unsafe_forms = unsafe_forms.union(
            unsafe_pairs.filter("in_longest").select("longest", "form")
        )
        unsafe_forms = unsafe_forms.groupBy("text_key").agg(
            collect_set("form").alias("unsafe")
        )
        term_spans = _term_spans(col("text"), col("unsafe"), generalise, len(kinds))
        annotated = mentions.join(unsafe_forms, "text_key", "left").withColumn(
            "terms", when(isnotnull("unsafe"), term_spans)
        )
        spans = snapshot(annotated.select("text_key", _all_spans().alias("spans")))

    # Only shuffle texts that may contain an entity for the join with their spans.
    text = col("row")[text_column]
    empty_spans = array().cast(_SPANS_TYPE)
    nested = nest_source_row(
        documents, suspect=may_contain_entities(column(text_column), kinds)
    )
    candidates = join_summary(
        nested.filter("suspect").withColumn("text_key", _text_key(text)),
        spans,
        ["text_key"],
        "left",
    )
    sanitised_text = when(col("spans").isNull(), text).otherwise(
        _replace(make_valid_utf8(text), col("spans"))
    )
    sanitised = restore_source_row(
        candidates,
        **{text_column: sanitised_text, "spans": coalesce("spans", empty_spans)}
    )
    return restore_source_row(
        nested.filter("NOT suspect"), **{text_column: text, "spans": empty_spans}
    ).union(sanitised)


def _text_key(text: Column) -> Column:
    return substring(unhex(sha2(text, 256)), 1, 16)


def _distinct_candidate_texts(
    texts: DataFrame, kinds: Sequence[EntityKind]
) -> DataFrame:
    text = col("text")
    distinct_texts = (
        texts.filter(may_contain_entities(text, kinds))
        .groupBy("text")
        .agg(count("*").alias("copies"))
    )
    return distinct_texts.withColumns(
        {"text_key": _text_key(text), "entities": find_entities(text, kinds)}
    )


def _explode_entities_with_stats(mentions: DataFrame) -> DataFrame:
    """Return one row per text and entity, with the entity's `texts` and `entity_rows` counts and `longest` text key."""

    def hash_entity(entity: Column) -> Column:
        return xxhash64(
            entity["kind"], regexp_replace(lower(entity["value"]), "[ ()-]", "")
        )

    entity_hash = explode(array_distinct(transform("entities", hash_entity))).alias(
        "name"
    )
    text_entities = mentions.withColumn("bytes", octet_length("text")).select(
        "text_key", "copies", "bytes", entity_hash
    )
    # Entities that occur in exactly the same texts have identical statistics, so they share one ID derived
    # from those texts. A directory of thousands of addresses then costs no more than a single address.
    entity_stats = text_entities.groupBy("name").agg(
        bit_xor(xxhash64("text_key")).alias("entity"),
        F.sum("copies").alias("entity_rows"),
        count("*").alias("texts"),
        F.max(struct("bytes", "text_key"))["text_key"].alias("longest"),
    )
    return join_summary(text_entities, entity_stats, ["name"])


def _meetings(
    mentions: DataFrame, named: DataFrame, min_texts: int, generalise: Generaliser
) -> DataFrame:
    """Return one co-occurrence row per text, recurring entity and term form, excluding the entity's `longest` text.

    A pair that co-occurs in multiple texts must appear in these rows, and `_per_text_cooccurrence_counts` covers
    the other pairs. This avoids a cross join of entities and terms in a directory whose entities each recur elsewhere.
    """
    recurring = named.filter(
        (col("texts") >= min_texts) & (col("text_key") != col("longest"))
    )
    recurring = recurring.groupBy("text_key").agg(
        collect_set(struct(*_ENTITY_COLUMNS)).alias("recurring")
    )
    forms = mentions.join(recurring, "text_key").withColumn(
        "form", explode(_term_forms(col("text"), generalise))
    )
    return forms.select("text_key", "copies", inline("recurring"), "form")


def _cooccurrence_counts(
    cooccurrences: DataFrame, mentions: DataFrame, generalise: Generaliser
) -> DataFrame:
    """Count the `texts` and `joint_rows` in which each entity and form co-occur, including the entity's longest text."""
    partial_counts = cooccurrences.groupBy(*_ENTITY_COLUMNS, "form").agg(
        F.sum("copies").alias("joint_rows"), count("*").alias("texts")
    )
    longest_texts = mentions.withColumnRenamed("text_key", "longest").join(
        cooccurrences.select("longest").distinct(), "longest"
    )
    longest_text_forms = longest_texts.select(
        "longest", "copies", explode(_term_forms(col("text"), generalise)).alias("form")
    )
    in_longest = col("copies").isNotNull()
    # Force a sort-merge join: the planner's size estimates ignore growth from `explode`, so it might broadcast.
    return partial_counts.join(
        longest_text_forms.hint("merge"), ["longest", "form"], "left"
    ).withColumns(
        {
            "in_longest": in_longest,
            "texts": col("texts") + in_longest.cast("int"),
            "joint_rows": col("joint_rows") + coalesce("copies", lit(0)),
        }
    )


def _per_text_cooccurrence_counts(
    mentions: DataFrame, named: DataFrame, generalise: Generaliser
) -> DataFrame:
    """Count each form's co-occurrences within each text alone, using the same schema as `_cooccurrence_counts`.

    Among the entities that co-occur with a form in only one text, the rarest has the highest disclosure ratio, so
    it is the only one tested. Co-occurrences in other texts could only increase disclosure. The result applies to
    this text alone, so `entity` is null and `longest` is the text's own key.
    """
    min_entity_counts = named.groupBy("text_key").agg(
        F.min("entity_rows").alias("entity_rows")
    )
    return mentions.join(min_entity_counts, "text_key").select(
        lit(None).cast("long").alias("entity"),
        "entity_rows",
        col("text_key").alias("longest"),
        explode(_term_forms(col("text"), generalise)).alias("form"),
        "copies",
        col("copies").alias("joint_rows"),
        lit(1).alias("texts"),
        lit(True).alias("in_longest"),
    )


def _term_forms(text: Column, generalise: Generaliser) -> Column:
    """Return a text's distinct terms and their generalisations, which are scored the same way."""
    raw_terms = array_distinct(regexp_extract_all(text, lit(_TERM_PATTERN), 0))
    return let(
        transform(raw_terms, lambda term: lower(term)),
        lambda terms: array_compact(
            array_union(terms, transform(terms, lambda term: generalise(term)))
        ),
    )


def _unsafe_pairs(
    pair_counts: DataFrame,
    texts: DataFrame,
    generalise: Generaliser,
    max_disclosure: float,
) -> DataFrame:
    forms = texts.select(explode(_term_forms(col("text"), generalise)).alias("form"))
    frequencies = forms.groupBy("form").agg(count("*").alias("form_rows"))

    information = log(lit(texts.count()) / col("entity_rows"))
    pmi = information + log(col("joint_rows") / col("form_rows"))
    is_unsafe = (pmi > _ROUNDING_TOLERANCE) & (
        pmi >= information * max_disclosure - _ROUNDING_TOLERANCE
    )
    return (
        join_summary(pair_counts, frequencies, ["form"])
        .filter(is_unsafe)
        .select("entity", "form", "longest", "in_longest")
    )


def _term_spans(
    text: Column, unsafe_forms: Column, generalise: Generaliser, precedence: int
) -> Column:
    def build_span(word: Column, offset: Column, buckets: Column) -> Column:
        generalised = generalise(lower(word["value"]))
        return struct(
            (offset + word["start"]).alias("start"),
            lit(precedence).alias("precedence"),
            (offset + word["end"]).alias("end"),
            lit(TERM_KIND).alias("kind"),
            coalesce(
                when(~is_in_buckets(generalised, buckets), generalised), lit("")
            ).alias("replacement"),
        )

    def find_passage_spans(passage: Column, buckets: Column) -> Column:
        unsafe_words = F.filter(
            locate_matches(passage["value"], _TERM_PATTERN),
            lambda word: is_in_buckets(lower(word["value"]), buckets),
        )
        return transform(
            unsafe_words, lambda word: build_span(word, passage["start"], buckets)
        )

    passages = locate_matches(text, _PASSAGE_PATTERN)
    return let(
        hash_buckets(unsafe_forms),
        lambda buckets: flatten(
            transform(passages, lambda passage: find_passage_spans(passage, buckets))
        ),
    )


def _all_spans() -> Column:
    def build_entity_span(entity: Column) -> Column:
        return entity.dropFields("value").withField(
            "replacement", format_string("<%s>", upper(entity["kind"]))
        )

    def drop_masked_terms(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, index: (span["kind"] != TERM_KIND)
                | (span["end"] > max_ends[index]),
            ),
        )

    sorted_spans = sort_array(
        concat(transform("entities", build_entity_span), coalesce("terms", array()))
    )
    return transform(
        let(sorted_spans, drop_masked_terms),
        lambda span: struct(
            *[
                span[name].alias(name)
                for name in ("kind", "start", "end", "replacement")
            ]
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum `end` of the spans preceding each span, followed by the overall maximum."""
    return concat(
        array(lit(0)), prefix_scan(transform(spans, lambda span: span["end"]), greatest)
    )


def _replace(text: Column, spans: Column) -> Column:
    def apply_replacements(blocks: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            return concat(
                substring_from_blocks(blocks, max_ends[index], span["start"]),
                span["replacement"],
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            substr(text, element_at(max_ends, -1) + 1),
        )

    return let(
        split_text_blocks(text),
        lambda blocks: let(
            _running_max_end(spans),
            lambda max_ends: apply_replacements(blocks, max_ends),
        ),
    )
