"""Entity resolution: assign one ID per patient across both exports, which have no patient IDs.

A person is identified by name and stable traits: sex, blood type and birth year. Admissions are
shuffled once, by name, with no pairwise comparison. Ambiguous matches are left unmerged, since a
false match does more harm than a missed one.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import fingerprint, fingerprint_hex, quoted, row_hash
from wardlens.functions.names import (
    strip_dash_suffix,
    name_match_key,
    is_placeholder,
    normalise_unaccented_name,
)
from wardlens.operators.cleaning import parse_dates
from wardlens.operators.joins import with_join_hint, look_up, prefiltered_lookup
from wardlens.operators.skew import find_skewed_groups, estimate_task_count
from wardlens.plans.tables import merge
from wardlens.schema import ADMISSION_KEY, ADMITTED, CONDITION
from wardlens.scratch import stage_to_parquet
from wardlens.sources import dataset

MAX_AGE = 120

# Admission year minus age gives two birth years per person, and a third if an age is off by one.
BIRTH_YEARS_PER_PERSON = 3

# A name is a likely misspelling if its words are this many times rarer than a similar name's.
RARER_WORDS = 10

# Name buckets are hash-partitioned, so many small buckets balance better than a few large ones.
BUCKETS_PER_TASK = 32

# About this many deletion variants of a name use as much memory as one admission row.
SHORT_NAMES_PER_ROW = 4

_BUCKET_COLUMN = "_name_bucket"
_TRAIT_COLUMNS = ["sex", "blood", "born"]
_PROFILE_KEY = ["spelling", *_TRAIT_COLUMNS]
_PERSON_KEY = ["spelling", "sex", "blood", "born_from"]
_IS_COMPLETE = "sex IS NOT NULL AND blood IS NOT NULL AND born_from IS NOT NULL"
_PROVIDER_HASH = (
    "if(doctor IS NULL OR hospital IS NULL, NULL, xxhash64(doctor, hospital))"
)


def identify_patients(admissions: DataFrame, age_col: str = "age") -> DataFrame:
    """Add ``patient_id`` to raw admissions and record the match rule in ``matched_by``:

    - ``traits``: matched on the name (ignoring case, spacing and accents) and the traits as given
    - ``partial_traits``: a trait is missing, and exactly one person of that name matches the rest
    - ``similar_name``: the name as written is rare, and the traits match a higher-ranked person
      whose name differs by one typo
    - ``unidentified``: the name is missing or a placeholder, so the ID comes from the admission key
    """
    partitioned = (
        admissions
        if _BUCKET_COLUMN in admissions.columns
        else _partition_by_name(admissions)
    )
    resolved, people = _resolve_people(partitioned, age_col)
    resolved = prefiltered_lookup(
        _with_person_id(resolved),
        stage_to_parquet(_match_misspelt_names(people)),
        ["person_id"],
    )
    matched = resolved.selectExpr(
        "admission.*",
        "if(matched_by IS NULL, NULL, coalesce(meant_id, person_id)) AS patient_id",
        "if(meant_id IS NULL, matched_by, 'similar_name') AS matched_by",
    )
    fallback_exprs = {
        "patient_id": F.coalesce("patient_id", fingerprint_hex(ADMISSION_KEY)),
        "matched_by": F.coalesce("matched_by", F.lit("unidentified")),
    }
    return matched.withColumns(fallback_exprs)


def identify_patients_across_exports(
    admissions: DataFrame, extract: DataFrame
) -> DataFrame:
    """Merge two exports and assign patient IDs.

    Age is not used for matching if rows with the same admission key differ by more than a year.
    """
    agreed_age = F.expr("if(bigint(max(age)) - min(age) <= 1, min(age), NULL)")
    merged = merge(
        admissions,
        extract,
        partial(_partition_by_name, merging=True),
        agreed_age=agreed_age,
    )
    return identify_patients(merged, "agreed_age").drop("agreed_age")


def count_patients(identified: DataFrame, group_col: str = CONDITION) -> DataFrame:
    """Count admissions, distinct patients and patients admitted more than once, per group."""
    per_patient = identified.groupBy(group_col, *fingerprint(["patient_id"])).agg(
        F.count("*").alias("n")
    )
    return per_patient.groupBy(group_col).agg(
        F.sum("n").alias("n_admissions"),
        F.count("*").alias("n_patients"),
        F.expr("count_if(n > 1)").alias("n_returning"),
    )


def _partition_by_name(admissions: DataFrame, merging: bool = False) -> DataFrame:
    """Partition admissions by a hash bucket of the name, ignoring any trailing note.

    Rows without a name are bucketed by admission key. So are rows in skewed buckets, which move to
    negative bucket numbers. Their keys are also salted to distribute duplicates, unless ``merging``
    is set: rows with the same key must then stay co-located, so exact duplicates in skewed buckets
    are dropped instead.
    """
    num_partitions = estimate_task_count(admissions.sparkSession, admissions.count())
    num_buckets = F.lit(BUCKETS_PER_TASK * num_partitions)
    key_hash = row_hash(ADMISSION_KEY)
    normalised = admissions.withColumn(
        _BUCKET_COLUMN, strip_dash_suffix(normalise_unaccented_name(F.col("name")))
    )
    bucket_hash = F.when(
        ~is_placeholder(F.col(_BUCKET_COLUMN)), F.xxhash64(_BUCKET_COLUMN)
    ).otherwise(key_hash)
    bucketed = normalised.withColumn(_BUCKET_COLUMN, F.pmod(bucket_hash, num_buckets))
    skewed_buckets = find_skewed_groups(bucketed, [_BUCKET_COLUMN])
    if skewed_buckets is not None:
        join_args = (
            with_join_hint(skewed_buckets),
            row_hash([_BUCKET_COLUMN]) == skewed_buckets["group_hash"],
        )
        skewed_rows = bucketed.join(*join_args, "left_semi")
        if merging:
            skewed_rows = skewed_rows.distinct()
        else:
            key_hash = F.xxhash64(key_hash, F.spark_partition_id())
        rebucketed = skewed_rows.withColumn(
            _BUCKET_COLUMN, -1 - F.pmod(key_hash, num_buckets)
        )
        bucketed = bucketed.join(*join_args, "left_anti").unionByName(rebucketed)
    return bucketed.repartition(num_partitions, _BUCKET_COLUMN)


def _resolve_people(
    partitioned: DataFrame, age_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return admissions with their ``person``, and people with complete traits and their count ``n``.

    ``n`` counts a person's admissions. Names are resolved within their partition. Skewed names that
    were split across partitions are resolved again from their distinct profiles.
    """
    matched = _fill_missing_traits(
        _split_by_birth_year(_strip_name_notes(_with_profile(partitioned, age_col)))
    )
    aggs = {"n": F.count("*"), "care": F.max("care")}
    person_window = Window.partitionBy("spelling", _BUCKET_COLUMN, "person").orderBy(
        F.lit(0)
    )
    full_window = person_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = F.row_number().over(person_window) == 1
    first_row_aggs = (
        F.when(is_first, agg.over(full_window)).alias(name)
        for name, agg in aggs.items()
    )
    output_cols = ["admission", "person", "matched_by"]
    staged = stage_to_parquet(
        matched.select(_BUCKET_COLUMN, *output_cols, *first_row_aggs)
    )

    unskewed = staged.where(f"{_BUCKET_COLUMN} >= 0")
    skewed = staged.where(f"{_BUCKET_COLUMN} < 0")
    resolved = unskewed.select(*output_cols)
    people = unskewed.where("n IS NOT NULL").select("person", *aggs)
    if not skewed.isEmpty():
        reprocessed = _with_profile(
            skewed.select("admission.*", F.lit(0).alias(_BUCKET_COLUMN)), age_col
        )
        reprocessed = _resolve_by_profile(stage_to_parquet(reprocessed))
        totals = reprocessed.groupBy("person").agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        resolved = resolved.union(reprocessed.select(*output_cols))
        people = people.union(stage_to_parquet(totals))
    people = people.select("person.*", *aggs)
    return resolved, people.where(f"spelling IS NOT NULL AND {_IS_COMPLETE}")


def _resolve_by_profile(df: DataFrame) -> DataFrame:
    """Assign a ``person`` to staged admissions, allowing any number of rows and notes per name.

    To bound the window partitions, each combination of name and traits is reduced to two rows at
    most: one with a note and one without, or two written variants.
    """
    written_keys = ["written", *_TRAIT_COLUMNS]
    profiles = stage_to_parquet(
        df.select(_BUCKET_COLUMN, "stem", "has_note", *written_keys).distinct()
    )
    stem_keys = [_BUCKET_COLUMN, "stem", "has_note", *_TRAIT_COLUMNS]
    flagged = look_up(
        profiles,
        stage_to_parquet(_flag_known_stems(profiles.select(*stem_keys).distinct())),
        stem_keys,
    )
    spellings = stage_to_parquet(_with_spelling(flagged))
    variants = spellings.groupBy(_BUCKET_COLUMN, *_PROFILE_KEY).agg(
        F.explode(F.array(F.min("written"), F.max("written"))).alias("written")
    )
    resolved = _fill_missing_traits(_split_by_birth_year(variants))
    resolved = stage_to_parquet(
        resolved.select(*_PROFILE_KEY, "person", "matched_by").distinct()
    )
    person_lookup = look_up(spellings, resolved, _PROFILE_KEY).select(
        *written_keys, "person", "matched_by"
    )
    return look_up(df, stage_to_parquet(person_lookup), written_keys)


def _with_profile(admissions: DataFrame, age_col: str) -> DataFrame:
    """Return each ``admission`` with its normalised name (``written``) and its traits.

    Non-standard trait values such as ``A +`` are treated as missing, because they too often
    conflict with the patient's other records.
    """
    profile_exprs = {
        "written": name_match_key(F.col("name")),
        "sex": F.expr("if(gender IN ('Female', 'Male', 'Other'), gender, NULL)"),
        "blood": F.expr("if(blood_type RLIKE '^(A|B|AB|O)[+-]$', blood_type, NULL)"),
        "born": F.expr(
            f"if({age_col} BETWEEN 0 AND {MAX_AGE}, year(_day) - {age_col}, NULL)"
        ),
        "care": F.expr(_PROVIDER_HASH),
        "admission": F.struct(
            *(quoted(name) for name in admissions.columns if name != _BUCKET_COLUMN)
        ),
    }
    parsed = parse_dates(admissions.withColumn("_day", F.col(ADMITTED)), ["_day"])
    profiles = parsed.select(
        _BUCKET_COLUMN, *(expr.alias(name) for name, expr in profile_exprs.items())
    )
    written = F.col("written")
    return profiles.withColumns(
        {"stem": strip_dash_suffix(written), "has_note": written.contains(" - ")}
    )


def _candidate_traits(
    name_col: str, needs_match: Column, trait_cols: list[str]
) -> Column:
    """For each ``needs_match`` row, collect the distinct traits of unflagged rows with the same name.

    The array size is bounded by the number of trait combinations. Unflagged rows get an empty array.
    """
    name_window = Window.partitionBy(name_col, _BUCKET_COLUMN).orderBy(
        F.when(needs_match, 1).otherwise(0)
    )
    candidate_window = name_window.rangeBetween(Window.unboundedPreceding, -1)
    return F.collect_set(F.struct(*trait_cols)).over(candidate_window)


def _strip_name_notes(df: DataFrame) -> DataFrame:
    """Add ``spelling``, dropping the dash suffix if the bare name occurs with compatible traits."""
    return _with_spelling(_flag_known_stems(df))


def _flag_known_stems(df: DataFrame) -> DataFrame:
    is_known = F.expr(
        "exists(bearers, b -> (b.sex = sex AND b.blood = blood"
        f" AND abs(b.born - born) < {BIRTH_YEARS_PER_PERSON}) IS NOT FALSE)"
    )
    candidates = _candidate_traits("stem", F.col("has_note"), _TRAIT_COLUMNS)
    return (
        df.withColumn("bearers", candidates)
        .withColumn("is_known", is_known)
        .drop("bearers")
    )


def _with_spelling(flagged: DataFrame) -> DataFrame:
    spelling = F.expr("if(is_known, stem, written)")
    return flagged.withColumn("spelling", spelling).drop("stem", "has_note", "is_known")


def _split_by_birth_year(df: DataFrame) -> DataFrame:
    """Split each run of consecutive birth years into per-person ranges starting at ``born_from``.

    A year with several written variants of the name starts a new run.
    """
    window = Window.partitionBy("spelling", _BUCKET_COLUMN, "sex", "blood")
    birth_year = F.col("born")
    written = F.col("written")
    ordered_window = window.orderBy(birth_year, written)
    gap = birth_year - F.lag(birth_year).over(ordered_window)
    continues_run = (gap == 1) | (
        (gap == 0) & (F.lag(written).over(ordered_window) == written)
    )
    return (
        df.withColumn("start", F.when(continues_run, None).otherwise(birth_year))
        .withColumn("start", F.max("start").over(window.orderBy(birth_year)))
        .withColumn(
            "born_from", F.expr(f"born - (born - start) % {BIRTH_YEARS_PER_PERSON}")
        )
        .drop("start")
    )


def _fill_missing_traits(df: DataFrame) -> DataFrame:
    """Assign each row a ``person``, filling in missing traits where the match is unambiguous.

    A row keeps its own traits unless they are incomplete and compatible with exactly one person
    who has the same name and complete traits.
    """
    is_partial = F.expr(f"spelling IS NOT NULL AND NOT ({_IS_COMPLETE})")
    compatible_candidates = F.expr(
        "filter(people, p -> (p.sex = sex AND p.blood = blood"
        f" AND born - p.born_from BETWEEN -1 AND {BIRTH_YEARS_PER_PERSON - 1}) IS NOT FALSE)"
    )
    matched_by = F.expr("if(fit IS NULL, 'traits', 'partial_traits')")
    return (
        df.withColumn("people", _candidate_traits("spelling", is_partial, _PERSON_KEY))
        .withColumn("people", compatible_candidates)
        .withColumn("fit", F.expr("if(size(people) = 1, people[0], NULL)"))
        .withColumn("person", F.coalesce("fit", F.struct(*_PERSON_KEY)))
        .withColumn("matched_by", F.when(F.col("spelling").isNotNull(), matched_by))
        .drop("people", "fit")
    )


def _with_person_id(df: DataFrame) -> DataFrame:
    serialised = df.withColumn("person_id", F.to_json("person"))
    return serialised.withColumn("person_id", fingerprint_hex(["person_id"]))


def _match_misspelt_names(people: DataFrame) -> DataFrame:
    """Map the ``person_id`` of each misspelt name to its canonical ID, ``meant_id``.

    Uses symmetric-delete matching: names with one letter deleted, inserted, substituted or moved
    become equal after deleting at most one letter from each. Partitioning by deletion variant and
    traits bounds each window, and each person is compared with the top-ranked candidate born within
    a year. Candidates are ranked by admission count, then by word frequency.

    Typos are rare, so a misspelling must have at most half the canonical name's admissions, rounded
    up. It must also have a word unique to that person, or far rarer words than the canonical name.
    If both have a single admission, a match requires rarer words or the same doctor and hospital.
    """
    variants = _explode_deletion_variants(people)
    variant_window = Window.partitionBy("meeting", "room", "part")
    candidate_window = variant_window.orderBy("born_from").rangeBetween(-1, 1)
    has_rarer_words = f"best.familiarity - own.familiarity >= ln({RARER_WORDS})"
    return (
        variants.withColumn("best", F.max("own").over(candidate_window))
        .where("NOT is_guest")
        .where(
            f"best > own AND 2 * own.n <= best.n + 1 AND (is_unheard_of OR {has_rarer_words})"
        )
        .where(f"own.n < best.n OR own.care = best.care OR {has_rarer_words}")
        .groupBy(F.col("own.person_id").alias("person_id"))
        .agg(F.max("best")["person_id"].alias("meant_id"))
    )


def _explode_deletion_variants(people: DataFrame) -> DataFrame:
    """Return one row per person and name deletion variant, co-located with its match candidates.

    People are repartitioned by blocking key before the explode, so the many variants are never
    shuffled. Blocks too large for one task are split by variant hash.
    """
    variant_hash = "xxhash64(concat(left(spelling, cut), substring(spelling, cut + 2)), sex, blood)"
    delete_positions = "if(keeps_initial, sequence(1, length(spelling)), array(0))"
    blocked = _assign_blocking_keys(_with_word_frequency_score(people))
    skewed_blocks = find_skewed_groups(_assign_blocking_keys(people), ["room"])
    if skewed_blocks is None:
        blocked = blocked.withColumn("tasks", F.lit(1))
    else:
        blocked = blocked.join(
            with_join_hint(skewed_blocks),
            row_hash(["room"]) == F.col("group_hash"),
            "left",
        )
        blocked = blocked.drop("group_hash").fillna({"tasks": 1})
    sub_blocks = f"array_distinct(transform({delete_positions}, cut -> pmod({variant_hash}, tasks)))"
    blocked = blocked.selectExpr(
        "*", f"explode(if(tasks = 1, array(0L), {sub_blocks})) AS part"
    )
    (total_chars,) = people.selectExpr("ifnull(sum(length(spelling)), 0)").first()
    num_partitions = estimate_task_count(
        people.sparkSession, total_chars // SHORT_NAMES_PER_ROW
    )
    partitioned = blocked.repartition(num_partitions, "room", "part").withColumn(
        "person", F.struct(*_PERSON_KEY)
    )
    return (
        _with_person_id(partitioned)
        .selectExpr("*", f"explode({delete_positions}) AS cut")
        .withColumn("meeting", F.expr(variant_hash))
        .where("tasks = 1 OR pmod(meeting, tasks) = part")
        .selectExpr(
            "meeting",
            "room",
            "part",
            "born_from",
            "is_guest",
            "is_unheard_of",
            "struct(n, familiarity, length(spelling) AS letters, person_id, care) AS own",
        )
    )


def _assign_blocking_keys(people: DataFrame) -> DataFrame:
    """Return one row per person and blocking key (``room``).

    The key hashes sex, blood type, birth decade and a deletion variant's initial, which is the
    name's first or second letter. People born in the first or last year of a decade are replicated
    to the adjacent decade with ``is_guest`` set, where they serve only as match candidates.
    """
    decades = "sequence(floor((born_from - 1) / 10), floor((born_from + 1) / 10))"
    initial = "substring(spelling, if(keeps_initial, 1, 2), 1)"
    return (
        people.selectExpr("*", f"explode({decades}) AS decade")
        .selectExpr("*", "explode(array(true, false)) AS keeps_initial")
        .withColumn("room", F.expr(f"hash(sex, blood, decade, {initial})"))
        .withColumn("is_guest", F.expr("decade <> floor(born_from / 10)"))
        .drop("decade")
    )


def _with_word_frequency_score(people: DataFrame) -> DataFrame:
    """Add ``familiarity``, the sum of the log frequencies of a name's words across all people.

    Also adds ``is_unheard_of``, which is true if any word is unique to that person.
    """
    words = people.selectExpr(
        "*", "explode(array_distinct(split(spelling, ' '))) AS word"
    )
    word_counts = stage_to_parquet(
        words.groupBy("word").agg(F.count("*").alias("bearers")).where("bearers > 1")
    )
    return (
        look_up(words, word_counts, ["word"], "left")
        .groupBy(*people.columns)
        .agg(
            F.expr("round(sum(ln(ifnull(bearers, 1))), 9) AS familiarity"),
            F.expr("bool_or(bearers IS NULL) AS is_unheard_of"),
        )
    )


def resolve_patient_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per admission key across both exports, with its patient ID."""
    return identify_patients_across_exports(
        dataset.admissions(spark, data_dir), dataset.extract(spark, data_dir)
    )


def patients_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patients per condition across both exports."""
    return count_patients(resolve_patient_identities(spark, data_dir))
