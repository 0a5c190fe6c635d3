"""Detect benchmark items in documents, including copies with different numbers, names and units.

Texts are tokenised, ignoring case and punctuation, and represented in two views. The literal view keeps every token.
The template view substitutes a typed placeholder (a slot) for each unit and each run of numbers or capitalised words.
Windows from both views are hashed and joined with the benchmark's windows. Matches with the same document-to-item
offset form an alignment, which counts only if its slots are consistent: a name or unit that repeats in the item
must have the same replacement each time, and distinct names must stay distinct. Numbers in an item are often
equal by chance, so their consistency is reported but not enforced.

Everything runs as built-in Spark expressions. Only matching windows are shuffled,
provided the benchmark is small enough to broadcast.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.llm.corpus import (
    select_id_and_text,
    read_corpus_table,
    broadcast_if_small,
    store,
    to_valid_text,
)

# English number words, units of measure and currencies as they appear in word problems.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year degree watt volt joule calorie cent dollar euro peso rupee
""".split()
UNIT_SIGNS = "mm cm m km inch inches foot feet ft mg g kg oz lb lbs ml l sec min h hr mph percent yen % $ € £ ¥".split()
# Common English sentence starters, which are not treated as names when capitalised.
SENTENCE_STARTERS = """
    what which who whom whose where when why how a an the this that these those my your his her its our their
    i you he she it we they there here each every all any some no both either neither many most much few other another
    is are was were am be do does did has have had can could shall should would might must not
    and but or so if then because although while since unless as at by for from in into of on to with without
    after before during about between over under now today yesterday tomorrow first next last later also
""".split()

_UNITS = [*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *UNIT_SIGNS]
# Thai, Lao, Myanmar, Khmer, kana and Han are written without spaces, so each of their characters is a token.
_UNSPACED_SCRIPTS = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3041}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}"
_TOKEN = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]+|[0-9]+(?:[.,][0-9]+){{0,6}}|[%$€£¥{_UNSPACED_SCRIPTS}]"
_NUMBER = "<number>"
_UNIT = "<unit>"
_NAME = "<name>"
_LITERAL, _TEMPLATE = 0, 1
_WINDOW_COLUMNS = ("keys", "places", "tokens")
_SEED_KEYS = 5


def _template_token(written: Column, token: Column) -> Column:
    is_capitalised = (written != token) & (
        F.substring(written, 2, 1) == F.substring(token, 2, 1)
    )
    return (
        F.when(
            F.ascii(token).between(ord("0"), ord("9")) | token.isin(NUMBER_WORDS),
            _NUMBER,
        )
        .when(token.isin(_UNITS), _UNIT)
        .when(is_capitalised & ~token.isin(SENTENCE_STARTERS), _NAME)
        .otherwise(token)
    )


def _as_generated_column(array: Column) -> Column:
    """Wrap the array in a generator so the optimiser does not inline it into every expression that uses it."""
    return F.explode(F.array(array))


def _build_token_views(texts: DataFrame, id_col: str) -> DataFrame:
    """Return one row per text and ``view``, where key ``i`` represents ``tokens[places[i]:places[i + 1]]``."""
    tokenised = texts.select(
        id_col,
        _as_generated_column(F.regexp_extract_all("text", F.lit(_TOKEN), 0)).alias(
            "written"
        ),
    )
    df = tokenised.withColumn(
        "tokens",
        _as_generated_column(F.transform("written", lambda token: F.lower(token))),
    )
    df = df.select(
        id_col,
        "tokens",
        _as_generated_column(F.zip_with("written", "tokens", _template_token)).alias(
            "typed"
        ),
    )

    def continues_run(pos: Column) -> Column:
        kind = F.get("typed", pos)
        return F.coalesce(
            kind.isin(_NAME, _NUMBER) & (kind == F.get("typed", pos - 1)), F.lit(False)
        )

    positions = F.sequence(F.lit(0), F.size("tokens"))
    df = df.withColumn(
        "starts",
        _as_generated_column(F.filter(positions, lambda pos: ~continues_run(pos))),
    )
    template = F.transform(
        F.slice("starts", 1, F.size("starts") - 1), lambda pos: F.get("typed", pos)
    )
    views = F.stack(
        F.lit(2),
        F.lit(_LITERAL),
        "tokens",
        positions,
        F.lit(_TEMPLATE),
        template,
        "starts",
    )
    return df.select(
        id_col,
        "tokens",
        (F.size("starts") - 1).alias("n_keys"),
        views.alias("view", "keys", "places"),
    )


def _hash_window(start: Column, width: Column) -> Column:
    return F.xxhash64("view", F.slice("keys", start + 1, width))


def _slice_keys(df: DataFrame, start: Column, width: Column) -> DataFrame:
    """Slice each row to ``width`` keys from ``start``, along with the corresponding ``places`` and ``tokens``."""
    token_start = F.get("places", start)
    token_end = F.get("places", F.least(start + width, F.size("keys")))
    tokens = F.slice(
        "tokens", token_start - F.get("places", 0) + 1, token_end - token_start
    )
    slices = (
        F.slice("keys", start + 1, width),
        F.slice("places", start + 1, width + 1),
        tokens,
    )
    return df.withColumns(dict(zip(_WINDOW_COLUMNS, slices)))


def _extract_windows(df: DataFrame) -> DataFrame:
    """Slice each row to the window defined by its ``at`` and ``width`` columns, and add the window hash."""
    return _slice_keys(
        df.withColumn("window", _hash_window(F.col("at"), F.col("width"))),
        F.col("at"),
        F.col("width"),
    )


def _is_slot(key: Column) -> Column:
    return key.isin(_NUMBER, _UNIT, _NAME)


def _build_item_windows(items: DataFrame, window: int, min_words: int) -> DataFrame:
    """Build the shortest windows with ``window`` tokens and ``min_words`` non-slot words that start or end at each key.

    Using both directions covers a partial copy end to end. An item with no such window becomes a single window.
    """

    def count_below(array_col: str, limit: Column) -> Column:
        return F.size(F.filter(array_col, lambda value: value < limit))

    def make_span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("at"), (end - start).alias("width"))

    def build_spans(pos: Column) -> Column:
        last_word = F.get("fixed", count_below("fixed", pos) + (min_words - 1))
        end = F.get("places", pos) + window
        first_word = F.get("fixed", count_below("fixed", pos + 1) - min_words)
        start = F.get("places", pos + 1) - window
        forward_span = make_span(
            pos, F.greatest(last_word + 1, count_below("places", end))
        )
        backward_span = make_span(
            F.least(first_word, count_below("places", start + 1) - 1), pos + 1
        )
        return F.array(
            F.when(last_word.isNotNull() & (end <= F.size("tokens")), forward_span),
            F.when(first_word.isNotNull() & (start >= 0), backward_span),
        )

    key_indices = F.sequence(F.lit(0), F.size("keys") - 1)
    df = items.withColumn(
        "fixed",
        _as_generated_column(
            F.filter(key_indices, lambda pos: ~_is_slot(F.get("keys", pos)))
        ),
    )
    df = df.withColumn(
        "spans",
        _as_generated_column(
            F.array_distinct(
                F.array_compact(F.flatten(F.transform(key_indices, build_spans)))
            )
        ),
    )
    spans = F.when(F.size("spans") > 0, F.col("spans")).otherwise(
        F.array(make_span(F.lit(0), F.size("keys")))
    )
    return _extract_windows(
        df.select(*items.columns, F.size("tokens").alias("n_tokens"), F.inline(spans))
    )


def _plan_probes(widths: list[int]) -> Column:
    """Plan the prefilter for the given window widths: probe ``seed`` consecutive keys every ``stride`` keys.

    Each run of ``stride`` windows shares a seed, so one probe can rule them all out with no false negatives.
    Windows of very short items use a separate probe so they do not slow down the search for the rest.
    """
    groups = [width for width in widths if width >= _SEED_KEYS], [
        width for width in widths if width < _SEED_KEYS
    ]
    probes = (
        (min(*group, _SEED_KEYS), max(min(group) - _SEED_KEYS, 0) + 1, group)
        for group in groups
        if group
    )
    return F.inline(F.array(*(F.struct(*map(F.lit, probe)) for probe in probes))).alias(
        "seed", "stride", "widths"
    )


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, window: int, min_words: int
) -> DataFrame:
    """Return each pair of document and item windows that match in either view, with its ``slots``."""
    items = benchmark.select(
        F.col("item_id").cast("long"), to_valid_text("text")
    ).distinct()
    items = items.select(
        F.struct("item_id", F.xxhash64("text").alias("digest")).alias("item"), "text"
    )
    index = store(
        _build_item_windows(
            _build_token_views(items, "item").where("n_keys > 0"), window, min_words
        ),
        "benchmark-windows",
    )

    probes = _plan_probes(index.agg(F.collect_set("width")).first()[0] or [window])
    seed = F.col("seed")
    stride = F.col("stride")
    base = F.col("base")
    offsets = F.explode(F.sequence(F.lit(0), stride - 1))
    seeds = (
        index.select("*", probes)
        .where(F.array_contains("widths", F.col("width")))
        .withColumn("base", offsets)
    )
    seeds = store(
        seeds.select(_hash_window(base, seed).alias("window")).distinct(),
        "benchmark-seeds",
    )

    max_base = F.size("keys") - (stride - 1 + seed)
    doc_views = (
        _build_token_views(select_id_and_text(docs), "doc_id")
        .drop("n_keys")
        .select("*", probes)
        .where(max_base >= 0)
    )
    doc_probes = doc_views.withColumn(
        "base", F.explode(F.sequence(F.lit(0), max_base, stride))
    )
    doc_probes = doc_probes.withColumn("window", _hash_window(base + stride - 1, seed))
    candidates = _slice_keys(doc_probes, base, stride - 1 + F.array_max("widths")).join(
        broadcast_if_small(seeds), "window", "semi"
    )
    spans = candidates.withColumn("width", F.explode("widths")).withColumn(
        "at", offsets
    )
    doc_windows = _extract_windows(
        spans.where(F.col("at") + F.col("width") <= F.size("keys"))
    ).selectExpr(
        "doc_id",
        "window",
        "base + at AS doc_at",
        "places AS doc_places",
        "tokens AS doc_tokens",
    )

    def get_slot_tokens(prefix: str, pos: Column) -> Column:
        bounds = F.col(f"{prefix}places")
        return F.slice(
            f"{prefix}tokens",
            bounds[pos] - bounds[0] + 1,
            bounds[pos + 1] - bounds[pos],
        )

    def build_slot(key: Column, pos: Column) -> Column:
        slot = F.struct(
            key.alias("kind"),
            get_slot_tokens("", pos).alias("old"),
            get_slot_tokens("doc_", pos).alias("new"),
        )
        return F.when(_is_slot(key), slot)

    matches = doc_windows.join(broadcast_if_small(index), "window").withColumn(
        "slots", _as_generated_column(F.array_compact(F.transform("keys", build_slot)))
    )
    # Matching on slots alone gives false positives: "Describe Ada Lovelace" and "Visit New York" share a template.
    n_changed = F.size(F.filter("slots", lambda slot: slot.old != slot.new))
    return matches.where(
        F.col("width") - n_changed >= F.least("width", F.lit(min_words))
    )


def _collect_union(column: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(column)))


def _any_pair_conflicts(
    kind: str, conflicts: Callable[[Column, Column], Column]
) -> Column:
    """Check whether any two slots of the given kind conflict within an alignment."""
    return F.exists(
        "slots",
        lambda a: (a.kind == kind)
        & F.exists("slots", lambda b: (b.kind == kind) & conflicts(a, b)),
    )


def _values_conflict(a: Column, b: Column) -> Column:
    return (a.old == b.old) & (a.new != b.new)


def _names_conflict(a: Column, b: Column) -> Column:
    """Check whether two name substitutions are inconsistent.

    Names that share a word are treated as the same, e.g. "Mary Ann", "Mary" and a sentence-initial "Dear Mary".
    """
    return (a.old == b.old) & ~F.arrays_overlap(a.new, b.new) | (
        a.new == b.new
    ) & ~F.arrays_overlap(a.old, b.old)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_words: int = 4,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it fully or partially contains.

    Matching windows of ``window`` tokens must cover ``min_tokens`` tokens of the item, or all of a shorter item,
    however short. ``coverage`` is the fraction covered, ``reparameterised`` is true if part of it matches only with
    substituted values, and ``numbers_agree`` is true if equal numbers in the item are also equal in the document.

    A template window is extended, up to the whole item, until it contains ``min_words`` non-slot words.
    If an item has fewer, a copy must leave ``min_words`` words and slots unchanged, or all of them in a shorter item.
    """

    def collect_positions(bounds_col: str) -> Column:
        return _collect_union(
            F.sequence(F.array_min(bounds_col), F.array_max(bounds_col) - 1)
        )

    window_matches = _match_windows(docs, benchmark, window, min_words)
    group_keys = ["doc_id", "item", "n_tokens", "n_keys"]
    alignments = window_matches.groupBy(
        *group_keys, "view", F.col("doc_at") - F.col("at")
    ).agg(
        collect_positions("places").alias("covered"),
        F.size(collect_positions("doc_places")).alias("n_own"),
        _collect_union("slots").alias("slots"),
    )
    consistent = alignments.where(
        ~_any_pair_conflicts(_NAME, _names_conflict)
        & ~_any_pair_conflicts(_UNIT, _values_conflict)
    )
    matches = consistent.groupBy(*group_keys).agg(
        F.size(_collect_union("covered")).alias("n_covered"),
        F.size(
            _collect_union(F.when(F.col("view") == _LITERAL, F.col("covered")))
        ).alias("n_verbatim"),
        F.sum("n_own").alias("n_own"),
        F.bool_and(~_any_pair_conflicts(_NUMBER, _values_conflict)).alias(
            "numbers_agree"
        ),
    )
    # A single number in a document can match a whole list in the item, so require enough document tokens too.
    return matches.where(
        f"n_covered >= least(n_tokens, {min_tokens}) AND n_own >= least(n_keys, {min_tokens})"
    ).select(
        "doc_id",
        "item.item_id",
        (F.col("n_covered") / F.col("n_tokens")).alias("coverage"),
        (F.col("n_verbatim") < F.col("n_covered")).alias("reparameterised"),
        "numbers_agree",
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the best match from ``find_benchmark_matches`` for each ``doc_id``.

    The best match has the highest coverage, with ties broken by the smallest ``item_id``, nulls first. A clean
    document has a null ``item_id`` and a coverage of 0.

    Null or tokenless texts on either side never match, and long texts are not truncated. Rows with a null ``doc_id``
    are dropped, rows sharing a ``doc_id`` count as one document, and benchmark items are deduplicated. Other
    columns are ignored. An empty benchmark leaves every document clean, and an empty corpus returns no rows.
    """
    best_match = F.min(
        F.struct(-F.col("coverage"), "item_id", "coverage", "reparameterised")
    ).alias("best")
    doc_matches = (
        find_benchmark_matches(docs, benchmark, **match_options)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), best_match)
    )
    results = (
        select_id_and_text(docs)
        .select("doc_id")
        .distinct()
        .join(doc_matches, "doc_id", "left")
    )
    columns = "n_items", "best.item_id", "best.coverage", "best.reparameterised"
    results = results.select(
        "doc_id", F.col("n_items").isNotNull().alias("contaminated"), *columns
    )
    return results.fillna({"n_items": 0, "coverage": 0.0, "reparameterised": False})


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item matches best."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)
