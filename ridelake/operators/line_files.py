"""Text files of whole lines, named by the tasks that write them."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Characters that JSON text cannot hold unescaped, so no line is ever quoted or taken for a comment.
SEPARATOR, COMMENT = "\u0001", "\u0002"


def write_json_lines(lines: DataFrame, folder: str, max_lines: int | None = None) -> None:
    """Write a single text column, one unchanged line per row, as ``.jsonl`` files in a new folder.

    The text writer has no choice of suffix; the CSV writer has, and with quoting
    off and one column its rows are the plain lines. Rows must hold no NULL, line
    break or other control character.
    """
    writer = (lines.write.mode("error").option("extension", "jsonl").option("sep", SEPARATOR).option("comment", COMMENT)
              .option("quote", "").option("escape", "").option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"))
    if max_lines:
        writer = writer.option("maxRecordsPerFile", str(max_lines))
    writer.csv(folder)
