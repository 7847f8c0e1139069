"""Speeches from the lines of plays."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from featureflow.functions.text import WHITESPACE_CHARS

# Two or more capital letters, with spaces between them at most, and a full stop.
SPEAKER_TAG = r"^\p{Lu}( *\p{Lu})+\.\z"


@F.udtf(returnType="work_id int, file_name string, part int, tag_line_id long, speaker string, n_lines long, text string")
class SpeechParts:
    """Cuts one file's lines, which come in order, at the speaker tags.

    Part 0 is what stands before the first tag: it goes on with the speech of an earlier file.
    """

    def __init__(self):
        self.place, self.part, self.tag, self.speaker, self.lines = None, 0, None, None, []

    def _finished(self) -> tuple:
        return (*self.place, self.part, self.tag, self.speaker, len(self.lines), "\n".join(self.lines))

    def eval(self, line: Row) -> Iterator[tuple]:
        if self.place and line["speaker"] is not None:
            yield self._finished()
        self.place = line["work_id"], line["file_name"]
        if line["speaker"] is not None:
            self.part, self.tag, self.speaker, self.lines = self.part + 1, line["line_id"], line["speaker"], []
        elif line["text"] is not None:
            self.lines.append(line["text"])

    def terminate(self) -> Iterator[tuple]:
        if self.place:
            yield self._finished()


def speeches(lines: DataFrame) -> DataFrame:
    """tag_line_id, work_id, speech_no, speaker, n_lines and text of every speech.

    A speech is a speaker tag and all lines after it up to the work's next tag, in the order of file, line number and id; it
    may run on into the next files. Blank lines are left out, and so are lines before a work's first tag. Files are cut one by
    one, so a work of any length is spread over the tasks; only the numbers of tags per file meet in one place.
    """
    bare = F.btrim("text", F.lit(WHITESPACE_CHARS))
    tag = F.when(bare.rlike(SPEAKER_TAG), F.expr("substring(bare, 1, length(bare) - 1)"))
    marked = lines.withColumn("bare", bare).select(
        "line_id", "work_id", "file_name", "line_no", tag.alias("speaker"), F.when(F.col("bare") != "", F.col("text")).alias("text"))
    parts = SpeechParts(marked.asTable().partitionBy("work_id", "file_name").orderBy("line_no", "line_id"))
    parts = parts.where("part > 0 or n_lines > 0")
    files = parts.groupBy("work_id", "file_name").agg(F.max("part").alias("tags"))
    earlier = Window.partitionBy("work_id").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("work_id", "file_name", F.coalesce(F.sum("tags").over(earlier), F.lit(0)).alias("before"))
    numbered = parts.join(offsets, ["work_id", "file_name"]).withColumn("speech_no", F.col("before") + F.col("part"))
    pieces = F.sort_array(F.collect_list(F.when(F.col("n_lines") > 0, F.struct("file_name", "part", "text"))))
    return numbered.where("speech_no > 0").groupBy("work_id", "speech_no").agg(
        F.max("tag_line_id").alias("tag_line_id"), F.max("speaker").alias("speaker"), F.sum("n_lines").alias("n_lines"),
        F.array_join(F.transform(pieces, lambda p: p["text"]), "\n").alias("text"),
    ).select("tag_line_id", "work_id", "speech_no", "speaker", "n_lines", "text")
