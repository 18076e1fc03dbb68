"""Reports for maintaining the lexicon and the keyword list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notesieve.classes import IRRELEVANT
from notesieve.functions.expressions import evaluate_once, safe_divide, sum_if
from notesieve.functions.sentences import PLAIN, Splitter
from notesieve.functions.text import words
from notesieve.lexicon import Keywords, Lexicon
from notesieve.operators.documents import (
    distinct_documents,
    match_documents,
    prefilter_by_lexicon,
    prepare_documents,
    regex_filter_documents,
)
from notesieve.operators.examples import has_valid_label
from notesieve.operators.sentences import explode_notes_and_sentences, explode_sentences
from notesieve.sources.frames import create_small_dataframe
from notesieve.sources.scratch import materialize

# Bin width, in characters, for the range join that finds overlapping matches.
_OVERLAP_BIN_SIZE = 32

# 2^15 registers give a HyperLogLog sketch a standard error of 0.6%.
_SKETCH_BITS = 15


def rule_hit_stats(notes: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count each rule's matches, matched notes, and notes that no other rule matches."""
    documents = prefilter_by_lexicon(notes.select("doc_id", "text"), lexicon)
    extracted = documents.select(
        "doc_id", evaluate_once(lexicon.extract()).alias("by_rule")
    )
    hits = extracted.select(
        "doc_id", (F.size("by_rule") == 1).alias("sole"), F.inline("by_rule")
    )
    per_note = hits.select(
        "doc_id", "rule_id", "sole", F.size("texts").alias("n")
    ).distinct()
    counts = per_note.groupBy("rule_id").agg(
        F.sum("n").alias("n_matches"),
        F.count("*").alias("n_notes"),
        F.count_if("sole").alias("n_sole_notes"),
    )
    return _fill_missing_rules(counts, lexicon)


def rule_overlap(notes: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count overlapping and nested matches for each pair of rules.

    When two matches overlap, one starts inside the other. A binned range join therefore compares each start
    offset only with the matches covering its bin, so the cost per match stays flat on notes with many matches.
    """
    matches = materialize(
        match_documents(notes, lexicon).select(
            "doc_id", "rule_id", "span_start", "span_end"
        )
    )
    start_bin = F.floor(F.col("span_start") / _OVERLAP_BIN_SIZE)
    end_bin = F.floor(F.col("span_end") / _OVERLAP_BIN_SIZE)
    match = F.struct("span_start", "rule_id", "span_end")
    by_covered_bin = matches.select(
        "doc_id",
        F.explode(F.sequence(start_bin, end_bin)).alias("stretch"),
        match.alias("early"),
    )
    by_start_bin = matches.select(
        "doc_id", start_bin.alias("stretch"), match.alias("late")
    )
    earlier, later = F.col("early"), F.col("late")
    overlaps = by_covered_bin.join(by_start_bin, ["doc_id", "stretch"]).filter(
        (earlier < later) & (later["span_start"] <= earlier["span_end"])
    )
    is_nested = (later["span_end"] <= earlier["span_end"]) | (
        later["span_start"] == earlier["span_start"]
    )
    return overlaps.groupBy(
        F.least(earlier["rule_id"], later["rule_id"]).alias("rule_a"),
        F.greatest(earlier["rule_id"], later["rule_id"]).alias("rule_b"),
    ).agg(
        F.count("*").alias("n_overlaps"),
        F.count_if(is_nested).alias("n_nested"),
        F.count_distinct("doc_id").alias("n_notes"),
    )


def term_frequencies(notes: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count matches, notes and patients for each category and matched term."""
    documents = prefilter_by_lexicon(
        notes.select("doc_id", "patient_id", "text"), lexicon
    )
    hits = documents.select(
        "doc_id", "patient_id", F.inline(lexicon.extract())
    ).distinct()
    return (
        hits.withColumn("term", F.explode("texts"))
        .groupBy("category", F.trim("term").alias("term"))
        .agg(
            F.count("*").alias("n_matches"),
            F.count_distinct("doc_id").alias("n_notes"),
            F.count_distinct("patient_id").alias("n_patients"),
        )
    )


def keyword_yield(
    notes: DataFrame, search_terms: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Count each keyword's matched notes, those the lexicon confirms, and confirmed notes unique to that keyword."""
    keywords = Keywords.from_frame(search_terms)
    documents = prepare_documents(notes.select("doc_id", "text"))
    matched = documents.withColumn(
        "places", evaluate_once(keywords.hitting_phrases())
    ).filter(F.size("places") > 0)
    per_note = matched.select(
        "doc_id", "places", lexicon.matches().alias("confirmed")
    ).distinct()
    counts = (
        per_note.withColumn("place", F.explode("places"))
        .groupBy("place")
        .agg(
            F.count("*").alias("n_notes"),
            F.count_if("confirmed").alias("n_confirmed"),
            F.count_if(F.col("confirmed") & (F.size("places") == 1)).alias("n_sole"),
        )
    )
    phrases = create_small_dataframe(
        notes.sparkSession,
        enumerate(keywords.phrases),
        "place bigint, phrase array<string>",
    )
    terms = search_terms.select(
        "term_id", "keyword", words(F.lower("keyword")).alias("phrase")
    )
    report = terms.join(phrases, "phrase", "left").join(counts, "place", "left")
    return report.drop("phrase", "place").fillna(0, counts.columns[1:])


def find_prefilter_misses(
    notes: DataFrame, keywords: Keywords, lexicon: Lexicon
) -> DataFrame:
    """Return notes that match the lexicon but fail the keyword prefilter, with their matched ``terms``."""
    missed = regex_filter_documents(notes.select("doc_id", "text"), lexicon).filter(
        ~keywords.hit()
    )
    matched_terms = F.transform(lexicon.matched_texts(), lambda match: F.trim(match))
    return (
        missed.select("doc_id", evaluate_once(matched_terms).alias("found"))
        .select(
            "doc_id",
            F.size("found").cast("long").alias("n_matches"),
            F.array_join(F.sort_array(F.array_distinct("found")), "|").alias("terms"),
        )
        .distinct()
    )


def find_matches_lost_to_splitting(
    notes: DataFrame, lexicon: Lexicon, splitter: Splitter = PLAIN
) -> DataFrame:
    """Return (note, rule) pairs with more matches in the full text than within individual sentences.

    The extra matches cross a sentence boundary, as in "e. cig" or at a wrapped line. They let the note
    pass the filter but are never classified.
    """
    parts = explode_notes_and_sentences(
        prefilter_by_lexicon(notes.select("doc_id", "text"), lexicon), splitter
    )
    hits = parts.filter(lexicon.may_match()).select(
        "doc_id", "part", F.inline(lexicon.extract())
    )
    per_part = hits.select(
        "doc_id", "part", "rule_id", F.size("texts").alias("n")
    ).distinct()
    counts = per_part.groupBy("doc_id", "rule_id").agg(
        sum_if(F.col("part") == 0, "n").alias("n_in_note"),
        sum_if(F.col("part") > 0, "n").alias("n_in_sentences"),
    )
    return counts.filter(F.col("n_in_note") > F.col("n_in_sentences"))


def lexicon_change_impact(
    notes: DataFrame, old_lexicon: Lexicon, new_lexicon: Lexicon
) -> DataFrame:
    """Return notes whose matched spans differ between two lexicons, marked ``gained``, ``lost`` or ``changed``.

    Only notes that match an added or removed pattern can differ, so only those are compared.
    """
    old_patterns, new_patterns = (
        {rule.pattern for rule in lexicon.rules}
        for lexicon in (old_lexicon, new_lexicon)
    )
    documents = prefilter_by_lexicon(
        notes.select("doc_id", "text"), _build_lexicon(old_patterns ^ new_patterns)
    )
    diff = {
        "kept": old_patterns & new_patterns,
        "removed": old_patterns - new_patterns,
        "added": new_patterns - old_patterns,
    }
    spans = F.struct(
        *(
            _match_spans(_build_lexicon(patterns)).alias(name)
            for name, patterns in diff.items()
        )
    )
    changed_notes = (
        documents.select("doc_id", F.inline(F.array(spans)))
        .withColumn("old", F.sort_array(F.array_union("kept", "removed")))
        .withColumn("new", F.sort_array(F.array_union("kept", "added")))
        .filter(F.col("old") != F.col("new"))
    )
    n_old = F.size("old").cast("long")
    n_new = F.size("new").cast("long")
    change = F.when(n_old == 0, "gained").when(n_new == 0, "lost").otherwise("changed")
    return changed_notes.select(
        "doc_id", n_old.alias("n_old"), n_new.alias("n_new"), change.alias("change")
    ).distinct()


def rule_label_precision(examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the labelled examples each rule matches and compute the fraction that are relevant."""
    labelled = prepare_documents(
        examples.filter(has_valid_label()).select("example_id", "label", "text")
    )
    matched = labelled.select(
        "example_id", "label", F.explode(lexicon.matching_rules()).alias("rule_id")
    )
    counts = (
        matched.distinct()
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("n_examples"),
            F.count_if(F.col("label") == IRRELEVANT).alias("n_irrelevant"),
        )
    )
    n_relevant = F.col("n_examples") - F.col("n_irrelevant")
    return _fill_missing_rules(counts, lexicon).withColumn(
        "relevant_share", safe_divide(n_relevant, "n_examples")
    )


def context_word_lift(
    notes: DataFrame, lexicon: Lexicon, splitter: Splitter = PLAIN
) -> DataFrame:
    """Compute each word's lift: its frequency in matching sentences relative to all sentences."""
    sentences = explode_sentences(
        distinct_documents(notes.select("doc_id", "text")), splitter
    )
    # Add an empty-string sentinel to every sentence so the same aggregation also yields the totals.
    occurrences = sentences.withColumn("is_instance", lexicon.matches()).select(
        "is_instance",
        F.explode(F.array_union(words("text"), F.lit([""]))).alias("word"),
    )
    counts = materialize(
        occurrences.groupBy("word")
        .agg(
            F.count_if("is_instance").alias("n_instances"),
            F.count("*").alias("n_sentences"),
        )
        .filter(F.col("n_instances") > 0)
    )
    _, total_instances, total_sentences = counts.filter(
        F.col("word") == ""
    ).first() or ("", 1, 1)
    lift = (F.col("n_instances") / total_instances) / (
        F.col("n_sentences") / total_sentences
    )
    return counts.filter(F.col("word") != "").withColumn("lift", lift)


def monthly_rule_trend(notes: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute the fraction of notes each rule matches, per month and over a trailing 12-month window."""
    dated_notes = prepare_documents(
        notes.select("doc_id", "note_time", "text").dropna(subset="note_time")
    )
    month = F.trunc(F.col("note_time").cast("date"), "month").alias("month_start")
    per_note = dated_notes.select(
        "doc_id", month, lexicon.matching_rules().alias("rules")
    ).distinct()
    # A note counts once per matching rule, but only its first exploded row counts towards the monthly total.
    per_rule = (
        per_note.select(
            "month_start", F.posexplode_outer("rules").alias("place", "rule_id")
        )
        .groupBy("month_start", "rule_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.zeroifnull("place") == 0).alias("n_first"),
        )
    )
    entry = F.when(F.col("rule_id").isNotNull(), F.struct("rule_id", "n"))
    per_month = per_rule.groupBy("month_start").agg(
        F.sum("n_first").alias("n_notes"),
        F.map_from_entries(F.collect_list(entry)).alias("by_rule"),
    )
    rule_ids = F.lit([rule.rule_id for rule in lexicon.rules]).cast("array<bigint>")
    counts = per_month.withColumn("rule_id", F.explode(rule_ids)).select(
        "rule_id",
        "month_start",
        "n_notes",
        F.zeroifnull(F.try_element_at("by_rule", "rule_id")).alias("n_matching"),
    )
    window_12m = Window.partitionBy("rule_id").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )
    window_12m = window_12m.rangeBetween(-11, 0)
    return counts.withColumns(
        {
            "share": safe_divide("n_matching", "n_notes"),
            "share_12m": safe_divide(
                F.sum("n_matching").over(window_12m), F.sum("n_notes").over(window_12m)
            ),
        }
    )


def patients_per_rule(notes: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return exact note counts and approximate distinct patients per rule and ``period`` (a year, or ``all``).

    A fixed-size HyperLogLog sketch is built for each year, and the sketches are merged for the total.
    """
    documents = prepare_documents(
        notes.select("doc_id", "patient_id", "note_time", "text").dropna()
    )
    year = F.format_string("%04d", F.year("note_time")).alias("year")
    hits = documents.select(
        "doc_id",
        "patient_id",
        year,
        F.explode(lexicon.matching_rules()).alias("rule_id"),
    )
    per_year = (
        hits.distinct()
        .groupBy("rule_id", "year")
        .agg(
            F.count("*").alias("n_notes"),
            F.hll_sketch_agg("patient_id", _SKETCH_BITS).alias("patients"),
        )
    )
    periods = per_year.withColumn("period", F.explode(F.array("year", F.lit("all"))))
    return periods.groupBy("rule_id", "period").agg(
        F.sum("n_notes").alias("n_notes"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
    )


def _fill_missing_rules(counts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return every rule with its category and counts, filling missing counts with zero."""
    rules = lexicon.to_frame(counts.sparkSession).drop("pattern")
    return rules.join(counts, "rule_id", "left").fillna(0)


def _build_lexicon(patterns: set[str]) -> Lexicon:
    return Lexicon(
        (rule_id, pattern, "") for rule_id, pattern in enumerate(sorted(patterns))
    )


def _match_spans(lexicon: Lexicon) -> Column:
    """Encode match spans as strings, since Spark's array set functions hash strings but scan structs linearly."""
    return F.transform(
        lexicon.find(),
        lambda match: F.concat_ws("-", match["span_start"], match["span_end"]),
    )
