r"""WARC archives: write pages as records, read them back across file splits.

An archive is read in splits, cut at the text that begins every record.  The
same text may also occur inside a payload, so each cut is only a candidate.
Its header says where the next record must begin; following these links from
the start of the file reaches the true records and nothing else.  The links
are followed by pointer jumping, so a file of n records takes log2(n) rounds.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.tables import read_table
from cohortlab.session import reliable_checkpoint, scratch_path

#: What every record of WARC 1.0 and 1.1 begins with; the rest of that line belongs to the piece behind the cut.
MAGIC = "WARC/1."
ROUND_ROWS = 500_000
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
GAP = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, smallest_revisit: int = 100, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html", captured: datetime | None = None) -> None:
    """Write one record per row to the archives in folder ``path``.

    Rows with equal payloads of at least ``smallest_revisit`` bytes are stored
    once: the smallest id is a response, the others are revisit records that
    refer to it and carry no payload.  A null html is an empty payload, a null
    url is written as an empty target.
    """
    moment = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("string").alias("_id"), F.col(id_col).alias("_key"),
                        F.regexp_replace(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"[\r\n]+", " ").alias("_url"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("_body"))
    rows = rows.withColumn("_digest", F.sha2(F.col("_body").cast("binary"), 256))
    shared = (rows.where(F.octet_length("_body") >= smallest_revisit).groupBy("_digest")
                  .agg(F.min("_key").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    # Read back from files, the digests have a known size: Spark sends few of them to the pages, and pages to many of them.
    copies = scratch_path(pages.sparkSession, "shared-payloads")
    shared.select("_digest", "_first").write.parquet(copies)
    rows = rows.join(pages.sparkSession.read.parquet(copies), "_digest", "left")
    revisit = F.coalesce(F.col("_key") != F.col("_first"), F.col("_first").isNotNull() & F.col("_key").isNull())
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, F.lit("")).otherwise(F.col("_body")))
    record = F.concat(
        F.lit(f"{MAGIC}1\r\n"), _line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce("_id", F.lit("")), F.lit(">"))),
        _line("WARC-Date", F.lit(moment)), _line("WARC-Target-URI", F.col("_url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("_digest"))),
        F.when(revisit, F.concat(_line("WARC-Profile", F.lit(PROFILE)), _line("WARC-Refers-To", F.concat(
            F.lit("<urn:page:"), F.col("_first").cast("string"), F.lit(">"))))).otherwise(F.lit("")),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    rows.select(record.alias("value")).write.option("lineSep", GAP).text(path)


def _field(header: Column, name: str) -> Column:
    return F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every record start; (file, block, row) names a piece, the same in every read."""
    return (spark.read.option("lineSep", MAGIC).text(path)
                 .select("value", F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_block_start").alias("block"),
                         F.monotonically_increasing_id().alias("row")))


def _http_size(value: Column, header: Column) -> Column:
    """Bytes of the HTTP header between the record's own header and the payload; 0 if the record holds no HTTP message.

    The message ends with the record, so a header without an end is cut off there.
    """
    begin = F.char_length(header) + 3
    end = F.call_function("locate", F.lit(GAP), value, begin)
    size = F.octet_length(F.substring(value, begin, F.when(end > 0, end - begin + 4).otherwise(F.char_length(value)).cast("int")))
    return F.when(F.lower(_field(header, "Content-Type")).startswith("application/http"), size.cast("long")).otherwise(0)


def _payload(value: Column) -> Column:
    """The bytes behind the record's own header and its HTTP header."""
    begin = F.col("head") + F.col("http")
    return F.substring(value.cast("binary"), (begin + 1).cast("int"), F.greatest(F.lit(0), F.col("length") - F.col("http")).cast("int"))


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """One row per occurrence of the record start: its offset, successor offset and header fields.

    ``whole`` marks a piece that holds exactly one record; its payload is
    digested where it is read.  ``successor`` is null where no header can be read.
    """
    head_end = F.instr("value", GAP)
    raw = _pieces(spark, path).withColumn(
        "header", F.when((head_end > 0) & F.col("value").rlike("^[01]\r\n"), F.substring(F.col("value"), F.lit(1), head_end + 1)))
    raw = raw.withColumns({
        "bytes": F.octet_length("value").cast("long"), "head": (F.octet_length("header") + 2).cast("long"),
        "length": F.regexp_extract("header", r"(?i)\r\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*\r\n", 1).try_cast("bigint"),
        "http": _http_size(F.col("value"), F.col("header"))})
    whole = F.coalesce(F.col("bytes") == F.col("head") + F.col("length") + len(GAP), F.lit(False))
    parsed = reliable_checkpoint(raw.select(
        "file", "block", "row", "bytes", "head", "length", "http", whole.alias("whole"),
        _field(F.col("header"), "WARC-Type").alias("type"), _field(F.col("header"), "WARC-Record-ID").alias("record"),
        _field(F.col("header"), "WARC-Refers-To").alias("refers"), F.when(whole, F.sha2(_payload(F.col("value")), 256)).alias("digest")))
    taken = F.col("bytes") + len(MAGIC)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = parsed.groupBy("file", "block").agg(F.sum(taken).alias("_all")).select(
        "file", "block", F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("file", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = parsed.withColumn("_in", F.coalesce(F.sum(taken).over(inside), F.lit(0))).join(blocks, ["file", "block"])
    offset = F.col("_base") + F.col("_in") - len(MAGIC)
    return (placed.withColumn("offset", offset).where("offset >= 0")
                  .withColumn("successor", F.col("offset") + len(MAGIC) + F.col("head") + F.col("length") + len(GAP))
                  .drop("_in", "_base"))


def reachable(links: DataFrame) -> DataFrame:
    """The (file, offset) pairs that the chain from offset 0 of each file passes through.

    ``links`` holds (file, offset, successor).  Every round doubles the length
    of each jump and so the part of the chain that is known.
    """
    # Links are three numbers and a name, so each round is stored in files of up to ROUND_ROWS of them.
    stored = lambda df: reliable_checkpoint(df.coalesce(files))
    files = -(-links.count() // ROUND_ROWS) or 1
    jumps = stored(links.where("offset >= 0 AND successor IS NOT NULL").select("file", "offset", "successor"))
    known = stored(links.where("offset = 0").select("file", "offset"))
    size = known.count()
    while size:
        landed = known.join(jumps, ["file", "offset"]).select("file", F.col("successor").alias("offset"))
        known = stored(known.union(landed).distinct())
        grown = known.count()
        if grown == size:
            break
        size = grown
        onward = jumps.select("file", F.col("offset").alias("successor"), F.col("successor").alias("_next"))
        jumps = stored(jumps.join(onward, ["file", "successor"]).select(
            "file", "offset", F.col("_next").alias("successor")))
    return known


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return the records below folder ``path``: record, type, refers, payload_bytes, payload_digest.

    Size and digest are computed from the stored bytes; a revisit takes them
    from the record that it refers to.  Record starts inside payloads are not
    records.  A cut-off last record counts with the bytes that are there.
    """
    found = reliable_checkpoint(candidates(spark, path))
    chain = reachable(found).withColumn("reached", F.lit(True))
    marked = found.join(chain, ["file", "offset"], "left")
    records = marked.where("reached AND whole").select(
        "record", "type", "refers", F.greatest(F.lit(0), F.col("length") - F.col("http")).alias("payload_bytes"),
        F.col("digest").alias("payload_digest"))
    owner = F.max(F.when(F.col("reached"), F.struct("offset", "whole"))).over(Window.partitionBy("file").orderBy("offset"))
    parts = reliable_checkpoint(marked.withColumn("owner", owner).where("NOT owner.whole").select(
        "file", "block", "row", "offset", F.col("owner.offset").alias("begin")))
    if parts.head() is not None:  # some payloads hold the record start: join their pieces again
        texts = parts.join(_pieces(spark, path), ["file", "block", "row"]).groupBy("file", "begin").agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("offset", "value"))), lambda p: p["value"]),
                         MAGIC).alias("_all"))
        joined = found.join(texts.withColumnRenamed("begin", "offset"), ["file", "offset"])
        header = F.substring(F.col("_all"), F.lit(1), F.instr("_all", GAP) + 1)
        joined = joined.withColumn("http", _http_size(F.col("_all"), header))
        payload = _payload(F.col("_all"))
        records = records.union(joined.select("record", "type", "refers", F.octet_length(payload).cast("long"),
                                              F.sha2(payload, 256)))
    records = reliable_checkpoint(records)
    stored = records.where("type = 'response'").groupBy(F.col("record").alias("refers")).agg(
        F.max(F.struct("payload_bytes", "payload_digest")).alias("_of"))
    revisits = records.where("type = 'revisit'").join(stored, "refers", "left")
    return records.where("type <> 'revisit'").union(revisits.select(
        "record", "type", "refers", F.col("_of.payload_bytes"), F.col("_of.payload_digest")))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to WARC archives in the shared scratch folder and read back from them."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, base_dir, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")
    return read_archives(spark, path).select(
        number("record").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        number("refers").alias("refers_to"))
