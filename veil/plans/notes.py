"""Note jobs: identifier spans, masking and the annotation layers (documents, sentences, tokens, tags, chunks)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.functions.arrays import REGION_TYPE, merge_regions, with_masked, with_replaced, with_value
from veil.functions.keyed import TEST_KEY, day_offset, surrogate, utc_date
from veil.functions.patterns import NOTE_RULES
from veil.functions.tokens import note_tags, sentence_tokens
from veil.operators import entities as E
from veil.operators import text as T
from veil.operators.joins import bounded_broadcast
from veil.operators.merged_table import merge_batch, read_merged
from veil.operators.name_lists import all_known_names, with_listed_spans
from veil.session import shared_dir
from veil.sources import read_table, write_table

KEY = ["note_id", "revision"]
NOTE_COLS = ["note_id", "revision", "patient_id", "note_type", "text"]


def distinct_notes(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """Delivered notes with repeated deliveries removed: one row per (note_id, revision)."""
    notes = read_table(spark, data_dir, "notes").select(*(cols or NOTE_COLS))
    return T.distinct_revisions(notes)


def notes_with_spans(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """Distinct note revisions with a ``spans`` array from the pattern, cue and registry rules."""
    notes = read_table(spark, data_dir, "notes").select(*(cols or NOTE_COLS))
    joined = E.registered_revisions(notes, read_table(spark, data_dir, "patients"))
    keep = [c for c in joined.columns if c not in E.REGISTRY_COLS]
    return E.with_rule_spans(joined).select(*keep, "spans")


def spans_of(notes: DataFrame) -> DataFrame:
    """Add ``spans`` to notes that already carry the registry columns."""
    return E.with_rule_spans(notes)


def entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier spans of every non-empty note revision, labelled DATE, PHONE, EMAIL, ID, AGE, NAME or LOCATION."""
    df = notes_with_spans(spark, data_dir).filter(F.length("text") > 0)
    return E.explode_spans(df)


def masked(df: DataFrame, char: str = "*", length: int | None = 4) -> DataFrame:
    """Add ``regions`` (merged spans) and ``masked_text`` to rows holding ``text`` and ``spans``."""
    regions = F.when(F.col("text").isNull(), F.array().cast("array<struct<start_pos:int,end_pos:int>>")).otherwise(
        merge_regions(F.col("spans"))
    )
    return with_masked(df.withColumn("regions", regions), F.col("text"), "regions", "masked_text", char, length)


def masked_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct note revisions with their masked text and region count (original text still attached)."""
    df = masked(notes_with_spans(spark, data_dir))
    return df.withColumn("n_entities", F.size("regions").cast("int"))


def mask_clinical_notes(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The main job: mask every identifier region of every delivered note with '****' and write the table.

    Neither the original text nor span texts are written. Returns the written table, read back.
    """
    df = masked_notes(spark, data_dir).select(
        "note_id", "revision", "patient_id", "note_type", "masked_text", "n_entities"
    )
    out_path = out_path or shared_dir(spark, "masked_notes")
    write_table(df, out_path)
    return spark.read.parquet(out_path)


def mask_notes_with_name_lists(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Mask notes as ``mask_clinical_notes`` does, and also hide every known patient, doctor, author and facility.

    ``n_added`` counts the regions that the note's own rules would not have touched.
    """
    patients, encounters, notes = (read_table(spark, data_dir, name) for name in ("patients", "encounters", "notes"))
    df = with_listed_spans(E.registered_revisions(notes.select(*KEY, "patient_id", "text"), patients), KEY, "text",
                           all_known_names(patients, encounters, notes))
    df = spans_of(df).withColumnRenamed("spans", "own")
    df = masked(df.withColumn("spans", F.concat("own", "listed")))
    added = F.filter("regions", lambda r: ~F.exists(
        "own", lambda s: (s["start_pos"] < r["end_pos"]) & (r["start_pos"] < s["end_pos"])))
    out_path = out_path or shared_dir(spark, "masked_notes_name_lists")
    write_table(df.select(*KEY, "masked_text", F.size("regions").cast("int").alias("n_entities"),
                          F.size(added).cast("int").alias("n_added")), out_path)
    return spark.read.parquet(out_path)


def written_date(text: Column) -> Column:
    """The date that a note writes as 2021-03-09, 3/9/2021 (month first) or March 9, 2021; null if there is no such day."""
    layout = F.when(text.contains("/"), "M/d/yyyy").when(text.contains(","), "MMMM d, yyyy").otherwise("yyyy-M-d")
    return F.try_to_timestamp(text, layout).cast("date")


def obfuscate_notes(spark: SparkSession, data_dir: str, key: str = TEST_KEY, out_path: str | None = None) -> DataFrame:
    """Replace identifiers by stand-ins that keep notes usable: dates move with their patient, all else gets a keyed name.

    A region that is just one date moves by the patient's offset. Any other becomes ``[LABEL-x]``, where equal texts get
    the same ``x`` in every note. Without a patient there is no offset, and dates get a stand-in too.
    """
    df = notes_with_spans(spark, data_dir, KEY + ["patient_id", "text"])
    df = df.withColumn("regions", F.when(F.col("text").isNull(), F.array().cast(REGION_TYPE)).otherwise(merge_regions("spans")))
    offset = day_offset(key, F.col("patient_id"))

    def described(r: Column) -> Column:
        inside = F.filter("spans", lambda s: (s["start_pos"] >= r["start_pos"]) & (s["end_pos"] <= r["end_pos"]))
        is_date = F.exists(inside, lambda s: (s["label"] == "DATE") & (s["start_pos"] == r["start_pos"]) & (s["end_pos"] == r["end_pos"]))
        text = F.col("text").substr(r["start_pos"] + 1, r["end_pos"] - r["start_pos"])
        first = F.array_min(F.transform(inside, lambda s: F.struct(s["start_pos"], -s["end_pos"], s["label"].alias("label"))))
        moved = F.date_format(F.date_add(F.when(is_date, written_date(text)), offset), "yyyy-MM-dd")
        name = F.concat(F.lit("["), first["label"], F.lit("-"), F.substring(surrogate(key, F.lower(text)), 1, 8), F.lit("]"))
        return F.struct(r["start_pos"].alias("start_pos"), r["end_pos"].alias("end_pos"), moved.alias("moved"), name.alias("name"))

    df = with_replaced(df.withColumn("found", F.transform("regions", described)), F.col("text"), "found", "obfuscated_text",
                       lambda r: F.coalesce(r["moved"], r["name"]))
    n_shifted = F.size(F.filter("found", lambda r: r["moved"].isNotNull())).cast("int")
    out_path = out_path or shared_dir(spark, "obfuscated_notes")
    write_table(df.select(*KEY, surrogate(key, F.col("patient_id")).alias("patient_ref"), "obfuscated_text",
                          n_shifted.alias("n_shifted"), (F.size("found") - n_shifted).cast("int").alias("n_replaced")), out_path)
    return spark.read.parquet(out_path)


def mask_same_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each region with one '*' per code point, so masked notes keep their length."""
    df = masked(notes_with_spans(spark, data_dir), length=None)
    n_chars = F.aggregate(F.col("regions"), F.lit(0), lambda acc, r: acc + r["end_pos"] - r["start_pos"])
    return df.select("note_id", "revision", "masked_text", n_chars.cast("int").alias("n_masked_chars"))


def mask_with_char(spark: SparkSession, data_dir: str, char: str = "#", length: int = 6) -> DataFrame:
    """Mask each region with ``char`` repeated ``length`` times."""
    if len(char) != 1:
        raise ValueError("the mask character must be a single character")
    df = masked(notes_with_spans(spark, data_dir), char=char, length=length)
    return df.select("note_id", "revision", "masked_text")


def note_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each note revision's raw text as one whole-document annotation."""
    return T.assemble_documents(distinct_notes(spark, data_dir, KEY + ["text"]))


def note_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences of every non-empty note revision with code-point offsets."""
    return T.split_sentences(distinct_notes(spark, data_dir, KEY + ["text"]))


def note_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and punctuation tokens of every sentence with note offsets."""
    return T.tokenize(note_sentences(spark, data_dir))


def token_vectors(spark: SparkSession, data_dir: str, dim: int = 32) -> DataFrame:
    """Every note token with its pretrained vector (by lower-cased form) or ``dim`` zeros when unknown."""
    tokens = note_tokens(spark, data_dir).withColumn("lookup", F.lower("token"))
    vectors = read_table(spark, data_dir, "word_vectors").select(
        F.col("token").alias("lookup"), F.col("vector")
    )
    joined = tokens.join(bounded_broadcast(vectors), "lookup", "left")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    return joined.select(
        *KEY, "sentence_idx", "token_idx", "token",
        F.coalesce(F.col("vector"), zeros).alias("vector"),
        F.col("vector").isNotNull().alias("known"),
    )


def sentence_rows_with_tags(notes: DataFrame) -> DataFrame:
    """One row per sentence with its ``tokens``, spans and BIO ``tags`` (rows carry ``text``, ``spans``)."""
    sent = T.with_sentences(notes.filter(F.length("text") > 0).select(*KEY, "text", "spans"))
    sent = sent.select(*KEY, "spans", F.posexplode_outer("sentences").alias("sentence_idx", "s")).filter(
        F.col("s").isNotNull())
    sent = sent.select(
        *KEY,
        F.col("sentence_idx").cast("int").alias("sentence_idx"),
        F.col("s.start_pos").alias("s_start"),
        F.col("s.end_pos").alias("s_end"),
        F.col("s.piece").alias("sentence"),
        F.filter("spans", lambda x: (x["start_pos"] < F.col("s.end_pos")) & (x["end_pos"] > F.col("s.start_pos")))
        .alias("spans"),
    )
    alone = F.array(F.struct(F.col("s_start").alias("start_pos"), F.col("sentence").alias("piece")))
    sent = sent.withColumn("tokens", sentence_tokens(alone))
    return sent.withColumn("tags", note_tags(F.col("tokens"), F.col("spans")))


def token_entity_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every note token tagged 'B-x', 'I-x' or 'O' from the rule-based identifier spans."""
    sent = sentence_rows_with_tags(notes_with_spans(spark, data_dir))
    return sent.select(
        *KEY, "sentence_idx", F.posexplode_outer(F.arrays_zip("tokens", "tags")).alias("token_idx", "z")
    ).filter(F.col("z").isNotNull()).select(
        *KEY, "sentence_idx", F.col("token_idx").cast("int"), F.col("z.tokens.piece").alias("token"),
        F.col("z.tags").alias("tag"),
    )


def entity_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-aligned identifier chunks per sentence, merged from the BIO tags."""
    sent = sentence_rows_with_tags(notes_with_spans(spark, data_dir))
    chunks = with_value(F.struct("tokens", "tags"), lambda s: E.chunks_from_tags(
        s["tokens"], s["tags"], F.col("sentence"), F.col("s_start")))
    return sent.select(*KEY, "sentence_idx", F.explode_outer(chunks).alias("c")).filter(
        F.col("c").isNotNull()).select(
        *KEY, "sentence_idx", "c.start_pos", "c.end_pos", "c.label", "c.chunk_text"
    )


def coarse_entity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold annotations with their coarse identifier class (NAME, LOCATION, ID, CONTACT, DATE, AGE)."""
    ann = read_table(spark, data_dir, "note_annotations").distinct()
    return ann.select(
        "note_id", "revision", "start_pos", "end_pos", "label", "annotator", E.coarse_label(F.col("label"))
        .alias("coarse_label")
    )


def sorted_span_lists(df: DataFrame) -> DataFrame:
    """Add ``texts`` and ``labels``: span texts and labels ordered by start, end, then label."""
    ordered = F.array_sort(F.col("spans"))
    return df.withColumn("texts", F.transform(ordered, lambda s: s["span_text"])).withColumn(
        "labels", F.transform(ordered, lambda s: s["label"])
    )


def entity_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per note revision, the identifier texts and labels in text order (empty arrays when none)."""
    df = notes_with_spans(spark, data_dir).filter(F.col("text").isNotNull())
    return sorted_span_lists(df).select(*KEY, "texts", "labels")


def first_entity_per_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first identifier (text and label) of each note revision; nulls when it has none."""
    df = entity_texts(spark, data_dir)
    return df.select(*KEY, F.get("texts", 0).alias("first_text"), F.get("labels", 0).alias("first_label"))


def gold_spans(annotations: DataFrame) -> DataFrame:
    """Per annotated revision, the annotator sorting first and an array of that annotator's spans."""
    first = annotations.groupBy(KEY).agg(F.min("annotator").alias("annotator"))
    return annotations.join(first, KEY + ["annotator"]).groupBy(KEY + ["annotator"]).agg(
        F.collect_list(F.struct("start_pos", "end_pos", "label")).alias("gold")
    )


def mask_with_gold_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask annotated revisions with '****' per region of the first annotator's gold spans."""
    gold = gold_spans(read_table(spark, data_dir, "note_annotations").distinct())
    notes = distinct_notes(spark, data_dir, KEY + ["text"])
    df = notes.join(gold, KEY)
    n = F.coalesce(F.length("text"), F.lit(0))
    clipped = F.transform(
        "gold",
        lambda s: F.struct(
            F.greatest(s["start_pos"], F.lit(0)).alias("start_pos"), F.least(s["end_pos"], n).alias("end_pos")
        ),
    )
    df = with_masked(df.withColumn("regions", merge_regions(clipped)), F.col("text"), "regions", "masked_text")
    return df.select(*KEY, "annotator", "masked_text", F.size("regions").cast("int").alias("n_regions"))


def residual_identifier_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold-annotated identifiers that masking did not fully cover, with how many of their characters it did."""
    ann = read_table(spark, data_dir, "note_annotations").select(
        *KEY, "start_pos", "end_pos", "label").distinct()
    regions = masked(notes_with_spans(spark, data_dir, KEY + ["patient_id", "text"])).filter(
        F.col("text").isNotNull()
    ).select(*KEY, "regions")
    df = ann.join(regions, KEY)
    covered = F.aggregate(
        F.col("regions"),
        F.lit(0),
        lambda acc, r: acc + F.greatest(
            F.lit(0), F.least(r["end_pos"], F.col("end_pos")) - F.greatest(r["start_pos"], F.col("start_pos"))
        ),
    )
    out = df.select(
        *KEY, "start_pos", "end_pos", "label",
        (F.col("end_pos") - F.col("start_pos")).cast("int").alias("span_len"),
        covered.cast("int").alias("covered_chars"),
    )
    return out.filter(F.col("covered_chars") < F.col("span_len"))


def clean_note_lines(spark: SparkSession, files_path: str) -> DataFrame:
    """Read note text files by line, trim edge whitespace and drop blank lines (file name and line number kept)."""
    from veil.sources import read_lines

    return T.clean_lines(read_lines(spark, files_path))


def mask_note_files(spark: SparkSession, files_path: str, out_path: str | None = None) -> DataFrame:
    """Mask identifiers line by line in note text files with the pattern rules, and write the masked lines."""
    lines = clean_note_lines(spark, files_path)
    df = E.with_rule_spans(lines, "line", registry=False, rules=NOTE_RULES)
    df = with_masked(df.withColumn("regions", merge_regions(F.col("spans"))), F.col("line"), "regions", "masked_line")
    df = df.select("file_name", "line_no", "masked_line")
    out_path = out_path or shared_dir(spark, "masked_note_lines")
    write_table(df, out_path)
    return spark.read.parquet(out_path)


def latest_note_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest revision of each note, with the number of distinct revisions delivered.

    A ``max`` of a struct led by revision is a single map-side-combined aggregation: no sort, no window.
    """
    notes = read_table(spark, data_dir, "notes")
    cols = [c for c in notes.columns if c not in ("note_id", "revision")]
    agg = notes.groupBy("note_id").agg(
        F.max(F.struct("revision", *cols)).alias("row"),
        F.size(F.collect_set("revision")).cast("int").alias("n_revisions"),
    )
    return agg.select("note_id", "row.revision", *[f"row.{c}" for c in cols], "n_revisions")


def staged_note_deid(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The staged de-identification (sentences, tokens, tags, chunks, masking) as a saved, reloaded model."""
    from veil.operators.pipeline import save_and_reload, staged_pipeline

    notes = E.registered_revisions(read_table(spark, data_dir, "notes").select(*NOTE_COLS), read_table(spark, data_dir, "patients"))
    model = staged_pipeline().fit(notes)
    model = save_and_reload(model, model_path or shared_dir(spark, "staged_model"))
    out = model.transform(notes)
    return out.select(*KEY, "masked_text", "n_chunks")


UPSERT_SCHEMA = (
    "note_id BIGINT, revision INT, patient_id BIGINT, masked_text STRING, n_entities INT, loaded_at TIMESTAMP"
)


def masked_revisions(notes: DataFrame, patients: DataFrame) -> DataFrame:
    """Rows of ``UPSERT_SCHEMA`` for the distinct revisions in ``notes``."""
    rows = masked(spans_of(E.registered_revisions(notes, patients)))
    return rows.withColumn("n_entities", F.size("regions").cast("int"))


def merge_notes(notes: DataFrame, patients: DataFrame, target: str) -> int:
    """Mask arriving ``notes`` and merge them into the table at ``target``, which holds each note's highest revision."""
    return merge_batch(target, masked_revisions(notes, patients), ["note_id"], F.col("revision"), UPSERT_SCHEMA)


def upsert_masked_notes(spark: SparkSession, data_dir: str, target: str | None = None, daily: int = 5) -> DataFrame:
    """Keep a masked notes table with each note's latest revision, merging deliveries in the order of their days.

    The last ``daily`` days are merged one by one, as a nightly job would; everything before them is the first load.
    """
    target = target or shared_dir(spark, "masked_latest")
    notes, patients = read_table(spark, data_dir, "notes"), read_table(spark, data_dir, "patients")
    day = utc_date(F.col("loaded_at"))
    last = sorted(row[0] for row in notes.select(day.alias("day")).distinct().orderBy(F.desc("day")).limit(daily).collect())
    if last:
        merge_notes(notes.where(day < last[0]), patients, target)
    for arrived in last:
        merge_notes(notes.where(day == arrived), patients, target)
    return read_merged(spark, target, UPSERT_SCHEMA)
