"""Corpus jobs: cleaning, tokenising, word statistics and line numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureflow.functions.text import (
    OTHER_CHARACTERS, clean_text, is_blank, letters_and_numbers, space_tokens,
)
from featureflow.operators import words as W
from featureflow.operators.similarity import most_similar
from featureflow.operators.speeches import speeches
from featureflow.operators.ordering import global_index, top_k_per_group
from featureflow.plans.sql_fragments import (
    DISTINCT_LINES, WORDS_CTE, WS_CHARS_SQL, clean_sql, words_sql,
)
from featureflow.session import checkpoint_root, job_folder, read_table
from featureflow.sources.corpus import cleaned_lines, distinct_lines, line_words, word_occurrences

INDEXED_LINES = 200_000  # lines whose words a task of the concordance holds


def _corpus(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "corpus_lines")


def corpus_top_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 15 most frequent cleaned words of the whole corpus (the flagship word count)."""
    return W.top_words(_corpus(spark, table_dir), 15)


CORPUS_TOP_WORDS_SQL = f"""
WITH {WORDS_CTE},
counts AS (SELECT word, count(*) AS count FROM occ GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word,
       CAST(count AS BIGINT) AS count
FROM counts ORDER BY count DESC, word LIMIT 15
"""


def word_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Occurrences of every distinct cleaned word."""
    return W.word_counts(_corpus(spark, table_dir)).select("word", F.col("count").cast("long"))


WORD_COUNT_SQL = f"""
WITH {WORDS_CTE}
SELECT word, CAST(count(*) AS BIGINT) AS count FROM occ GROUP BY word
"""


def unique_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact number of distinct cleaned words."""
    return W.word_totals(_corpus(spark, table_dir)).select("n_unique")


UNIQUE_WORDS_SQL = f"""
WITH {WORDS_CTE}
SELECT CAST(count(DISTINCT word) AS BIGINT) AS n_unique FROM occ
"""


def mean_word_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Total words, distinct words and mean occurrences per distinct word."""
    return W.word_totals(_corpus(spark, table_dir))


MEAN_WORD_FREQUENCY_SQL = f"""
WITH {WORDS_CTE}
SELECT CAST(count(*) AS BIGINT) AS n_words, CAST(count(DISTINCT word) AS BIGINT) AS n_unique,
       CASE WHEN count(DISTINCT word) > 0 THEN count(*) / count(DISTINCT word) END AS mean_frequency
FROM occ
"""


def word_lengths(spark: SparkSession, table_dir: str) -> DataFrame:
    """Length in code points of every distinct cleaned word."""
    return (
        W.word_counts(_corpus(spark, table_dir))
        .select("word", F.char_length("word").cast("int").alias("n_chars"))
    )


WORD_LENGTHS_SQL = f"""
WITH {WORDS_CTE}
SELECT word, CAST(length(word) AS INTEGER) AS n_chars FROM occ GROUP BY word
"""


def plural_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every distinct cleaned word with the suffix 's' appended, no grammar rules."""
    return (
        W.word_counts(_corpus(spark, table_dir))
        .select("word", F.concat("word", F.lit("s")).alias("plural"))
    )


PLURAL_WORDS_SQL = f"""
WITH {WORDS_CTE}
SELECT word, word || 's' AS plural FROM occ GROUP BY word
"""


def word_token_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words after cleaning and splitting at white space runs, and lines giving any word."""
    return W.word_line_totals(_corpus(spark, table_dir))


WORD_TOKEN_COUNT_SQL = f"""
WITH {WORDS_CTE},
per_line AS (SELECT line_id, count(*) AS n FROM occ GROUP BY line_id)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_words,
       CAST(count(*) AS BIGINT) AS n_lines_with_words
FROM per_line
"""


def _space_split(spark: SparkSession, table_dir: str) -> DataFrame:
    lines = cleaned_lines(_corpus(spark, table_dir)).where(F.col("text").isNotNull())
    return lines.select(space_tokens(F.col("clean_text")).alias("tokens"))


def space_token_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tokens from splitting cleaned lines at every single space, empty tokens kept."""
    toks = _space_split(spark, table_dir)
    return toks.agg(
        F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("long").alias("n_tokens"),
        F.coalesce(
            F.sum(F.size(F.filter("tokens", lambda t: t == F.lit("")))), F.lit(0)
        ).cast("long").alias("n_empty"),
    )


SPACE_TOKEN_COUNT_SQL = f"""
WITH lines AS (
  SELECT string_split({clean_sql('text')}, ' ') AS toks FROM {DISTINCT_LINES} WHERE text IS NOT NULL
)
SELECT CAST(coalesce(sum(len(toks)), 0) AS BIGINT) AS n_tokens,
       CAST(coalesce(sum(len(list_filter(toks, lambda t: t = ''))), 0) AS BIGINT) AS n_empty
FROM lines
"""


def top_space_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five largest space-split tokens in descending code-point order, repeats kept."""
    toks = _space_split(spark, table_dir).select(F.explode("tokens").alias("token"))
    ranked = toks.orderBy(F.col("token").desc()).limit(5)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("token").desc())).cast("int").alias("rank"),
        "token",
    )


TOP_SPACE_TOKENS_SQL = f"""
WITH toks AS (
  SELECT unnest(string_split({clean_sql('text')}, ' ')) AS token
  FROM {DISTINCT_LINES} WHERE text IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY token DESC) AS INTEGER) AS rank, token
FROM toks ORDER BY token DESC LIMIT 5
"""


def normalize_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each distinct line cleaned; NULL text stays NULL."""
    return cleaned_lines(_corpus(spark, table_dir)).select("line_id", "clean_text")


NORMALIZE_TEXT_SQL = f"""
SELECT line_id, {clean_sql('text')} AS clean_text FROM {DISTINCT_LINES}
"""


def parse_text_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per word occurrence with its 0-based position in the line."""
    return line_words(_corpus(spark, table_dir)).select(
        "line_id", F.posexplode("words").alias("pos", "word")
    ).select("line_id", F.col("pos").cast("int"), "word")


PARSE_TEXT_WORDS_SQL = f"""
WITH lines AS (SELECT line_id, {clean_sql('text')} AS c FROM {DISTINCT_LINES}),
ws AS (SELECT line_id, {words_sql('c')} AS w
       FROM lines)
SELECT line_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word FROM ws
"""


def line_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows, distinct lines, and distinct lines holding a non-white-space character."""
    per_line = _corpus(spark, table_dir).groupBy("line_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max((~is_blank(F.col("text"))).cast("int")).alias("nonblank"),
    )
    return per_line.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.coalesce(F.sum("nonblank"), F.lit(0)).cast("long").alias("n_nonblank"),
    )


LINE_COUNT_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM corpus_lines) AS n_rows,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE text IS NOT NULL AND
            length(trim(text, {WS_CHARS_SQL})) > 0) AS BIGINT)
         AS n_nonblank
FROM {DISTINCT_LINES}
"""


def group_sizes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number of distinct lines per work, blank and NULL-text lines included."""
    return (
        distinct_lines(_corpus(spark, table_dir), "work_id")
        .groupBy("work_id").agg(F.count(F.lit(1)).cast("long").alias("n_lines"))
    )


GROUP_SIZES_SQL = f"""
SELECT work_id, CAST(count(*) AS BIGINT) AS n_lines FROM {DISTINCT_LINES} GROUP BY work_id
"""


def word_count_by_work(spark: SparkSession, table_dir: str) -> DataFrame:
    """Word occurrences per work, with the work's title and language."""
    counts = W.word_counts(_corpus(spark, table_dir), "work_id")
    works = read_table(spark, table_dir, "works").select("work_id", "title", "lang")
    return counts.join(works, "work_id", "left").select(
        "work_id", "title", "lang", "word", F.col("count").cast("long")
    )


WORD_COUNT_BY_WORK_SQL = f"""
WITH {WORDS_CTE},
counts AS (SELECT work_id, word, count(*) AS count FROM occ GROUP BY work_id, word)
SELECT c.work_id, w.title, w.lang, c.word, CAST(c.count AS BIGINT) AS count
FROM counts c LEFT JOIN works w ON c.work_id = w.work_id
"""


def top_words_by_work(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten most frequent cleaned words of each work."""
    return W.top_words_per(_corpus(spark, table_dir), "work_id", 10)


TOP_WORDS_BY_WORK_SQL = f"""
WITH {WORDS_CTE},
counts AS (SELECT work_id, word, count(*) AS count FROM occ GROUP BY work_id, word),
ranked AS (
  SELECT work_id, CAST(row_number() OVER (PARTITION BY work_id ORDER BY count DESC, word) AS INTEGER)
         AS rank, word, CAST(count AS BIGINT) AS count
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
"""


def corpus_numbered_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every cleaned line numbered in file order, rendered as 'index: line'."""
    lines = distinct_lines(_corpus(spark, table_dir), "file_name", "line_no", "text").select(
        "line_id", "file_name", "line_no",
        F.coalesce(clean_text(F.col("text")), F.lit("")).alias("clean_text"),
    )
    indexed = global_index(
        lines, [F.col("file_name"), F.col("line_no"), F.col("line_id")], "line_index"
    )
    return indexed.select(
        "line_id", "line_index", "clean_text",
        F.concat(F.col("line_index").cast("string"), F.lit(": "), F.col("clean_text")).alias("rendered"),
    )


CORPUS_NUMBERED_LINES_SQL = f"""
WITH lines AS (
  SELECT line_id, file_name, line_no, coalesce({clean_sql('text')}, '') AS clean_text
  FROM {DISTINCT_LINES}
),
idx AS (
  SELECT line_id, CAST(row_number() OVER (ORDER BY file_name, line_no, line_id) - 1 AS BIGINT)
         AS line_index, clean_text
  FROM lines
)
SELECT line_id, line_index, clean_text, CAST(line_index AS VARCHAR) || ': ' || clean_text AS rendered
FROM idx
"""


def approx_unique_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated number of distinct cleaned words (HyperLogLog++, 1% relative s.d.)."""
    return W.approximate_distinct_words(_corpus(spark, table_dir))


def approx_top_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Heavy hitters of the corpus: its most frequent words with their counts."""
    return W.approximate_top_words(_corpus(spark, table_dir))


def normalize_text_alnum(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines cleaned down to letters, numbers and white space, in lower case."""
    return distinct_lines(_corpus(spark, table_dir), "text").select(
        "line_id", letters_and_numbers(F.col("text")).alias("clean_text")
    )


NORMALIZE_TEXT_ALNUM_SQL = f"""
SELECT line_id, trim(lower(regexp_replace(text, '{OTHER_CHARACTERS}', '', 'g')), {WS_CHARS_SQL}) AS clean_text
FROM {DISTINCT_LINES}
"""


def corpus_word_index(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """A concordance: for each word and file, its occurrences there and the lines that hold it.

    Written to ``<output>/word_index`` in word order, so that a lookup by word reads the few files
    whose range holds it. A frequent word may span several of them. The number of tasks follows the
    number of lines, so that the memory of one task doesn't grow with the corpus.
    """
    path = f"{output or job_folder(spark, 'corpus_word_index')}/word_index"
    corpus = _corpus(spark, table_dir).select("line_id", "text", "file_name", "line_no")
    tasks = max(spark.sparkContext.defaultParallelism, -(-corpus.count() // INDEXED_LINES))
    # dealt out once by line and once by word and file: the groupings below then need no further shuffle
    found = word_occurrences(corpus.repartition(tasks, "line_id"), "file_name", "line_no").repartition(tasks, "word", "file_name")
    per_line = found.groupBy("word", "file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
    index = per_line.groupBy("word", "file_name").agg(
        F.sum("n").cast("long").alias("count"), F.sort_array(F.collect_list("line_no")).alias("line_nos")
    )
    index.repartitionByRange(tasks, "word", "file_name").sortWithinPartitions("word", "file_name").write.parquet(path)
    return spark.read.parquet(path)


CORPUS_WORD_INDEX_SQL = f"""
WITH lines AS (SELECT file_name, line_no, {clean_sql('text')} AS clean_text FROM {DISTINCT_LINES}),
occ AS (SELECT file_name, line_no, unnest({words_sql('clean_text')}) AS word FROM lines)
SELECT word, file_name, CAST(count(*) AS BIGINT) AS count, list_sort(list(DISTINCT line_no)) AS line_nos
FROM occ GROUP BY word, file_name
"""


def corpus_distinctive_words(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The words that set each work apart from the other works in its language.

    A word scores its occurrences in the work times ln(works of the language / those with the word).
    """
    checkpoint_root(spark)
    works = read_table(spark, table_dir, "works").select("work_id", "title", "lang")
    counts = W.word_counts(_corpus(spark, table_dir), "work_id").join(works, "work_id").checkpoint()
    sizes = counts.select("lang", "work_id").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("_works"))
    holding = counts.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("_holding"))
    scored = (
        counts.join(holding, ["lang", "word"]).join(sizes, "lang")
        .where(F.col("_holding") < F.col("_works"))
        .withColumn("score", F.col("count") * F.ln(F.col("_works") / F.col("_holding")))
    )
    # Equal scores may differ in their last bits, so ties are told by the rounded score.
    top = top_k_per_group(scored, ["work_id"], k, [F.round("score", 9).desc(), F.col("word").asc()], "word")
    return top.select("work_id", "title", F.col("rank").cast("int"), "word", F.col("count").cast("long"), "score")


CORPUS_DISTINCTIVE_WORDS_SQL = f"""
WITH {WORDS_CTE},
c AS (SELECT work_id, title, lang, word, count(*) AS n FROM occ JOIN works USING (work_id) GROUP BY ALL),
s AS (SELECT lang, count(DISTINCT work_id) AS works FROM c GROUP BY lang),
h AS (SELECT lang, word, count(*) AS holding FROM c GROUP BY lang, word),
r AS (
  SELECT work_id, title, word, n, n * ln(works / holding) AS score,
         row_number() OVER (PARTITION BY work_id ORDER BY round(n * ln(works / holding), 9) DESC, word) AS rank
  FROM c JOIN s USING (lang) JOIN h USING (lang, word) WHERE holding < works
)
SELECT work_id, title, CAST(rank AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS count, score FROM r WHERE rank <= 10
"""


def similar_works(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five works in the same language whose word counts are most like each work's, by cosine."""
    works = read_table(spark, table_dir, "works").select("work_id", "title", "lang")
    counts = W.word_counts(_corpus(spark, table_dir), "work_id").join(works.select("work_id", "lang"), "work_id")
    titles = works.select("work_id", "title")
    return most_similar(counts, "lang", "work_id", "word", "count", 5).join(titles, "work_id").join(
        titles.select(F.col("work_id").alias("similar"), F.col("title").alias("similar_title")), "similar"
    ).select("work_id", "title", "rank", F.col("similar").alias("similar_work_id"), "similar_title", "similarity")


SIMILAR_WORKS_SQL = f"""
WITH {WORDS_CTE},
counts AS (SELECT work_id, word, count(*) AS n FROM occ GROUP BY work_id, word),
sizes AS (SELECT c.work_id, w.title, w.lang, sqrt(sum(n * n)) AS size
          FROM counts c JOIN works w ON c.work_id = w.work_id GROUP BY c.work_id, w.title, w.lang),
dots AS (SELECT a.work_id AS a, b.work_id AS b, sum(a.n * b.n) AS dot FROM counts a JOIN counts b ON a.word = b.word GROUP BY a.work_id, b.work_id),
pairs AS (
  SELECT a.work_id, a.title, b.work_id AS similar_work_id, b.title AS similar_title, coalesce(dot, 0) / (a.size * b.size) AS similarity
  FROM sizes a JOIN sizes b ON a.lang = b.lang AND a.work_id <> b.work_id LEFT JOIN dots ON dots.a = a.work_id AND dots.b = b.work_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY work_id ORDER BY round(similarity, 9) DESC, similar_work_id) AS INTEGER) AS rank FROM pairs)
SELECT work_id, title, rank, similar_work_id, similar_title, similarity FROM ranked WHERE rank <= 5
"""


def speaker_turns(spark: SparkSession, table_dir: str) -> DataFrame:
    """The corpus as speeches: each speaker tag with everything said until the work's next tag."""
    return speeches(distinct_lines(_corpus(spark, table_dir), "work_id", "file_name", "line_no", "text"))


SPEAKER_TURNS_SQL = rf"""
WITH l AS (SELECT DISTINCT line_id, work_id, file_name, line_no, text, trim(coalesce(text, ''), {WS_CHARS_SQL}) AS bare FROM corpus_lines),
tagged AS (SELECT *, regexp_full_match(bare, '\p{{Lu}}( *\p{{Lu}})+\.') AS is_tag FROM l),
placed AS (SELECT *, sum(CAST(is_tag AS INTEGER)) OVER (PARTITION BY work_id ORDER BY file_name, line_no, line_id) AS speech_no FROM tagged)
SELECT min(line_id) FILTER (is_tag) AS tag_line_id, work_id, CAST(speech_no AS BIGINT) AS speech_no,
       min(bare[:-2]) FILTER (is_tag) AS speaker, count(*) FILTER (NOT is_tag AND bare <> '') AS n_lines,
       coalesce(string_agg(text, chr(10) ORDER BY file_name, line_no, line_id) FILTER (NOT is_tag AND bare <> ''), '') AS text
FROM placed WHERE speech_no > 0 GROUP BY work_id, speech_no
"""
