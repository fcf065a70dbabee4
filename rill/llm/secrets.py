"""Secret scans over a ledger of blobs, with DataFrame functions only.

Texts are addressed by content: every distinct text is one blob, named by its
SHA-256.  A ledger table keeps which blob was scanned under which rule version and
what was found.  A scan reads the ledger, looks only at blobs that it lacks for the
current rules, adds them in one batch, and joins the findings back to every path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.llm.corpus import documents, stored
from rill.session import work_dir

RULE_VERSION = "3"
ASSIGN = (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
#: What may stand between the pieces of a key: white space, quotes, comment marks and written-out line breaks.
_BETWEEN = r"(?:\\[nrt]|[\s\"'>#*|,\\])*+"
#: From the BEGIN line to the END line of the same name.  Without one, to the end of the
#: Base64 text; its last piece may be short if it ends its line.  Possessive repeats keep
#: the matcher's stack flat on long texts.
PRIVATE_KEY = (
    r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END \1PRIVATE KEY-----"
    rf"|(?:{_BETWEEN}[A-Za-z][A-Za-z-]*+: [^\r\n\\]*+)*+"
    rf"(?:{_BETWEEN}[A-Za-z0-9+/]{{20,}}+={{0,2}}+)++"
    rf"(?:{_BETWEEN}[A-Za-z0-9+/]++(?:=|(?=[\s\"',]*+$)|(?=[\x20\t\"',+]*+(?:[\r\n]|\\[nr])))=?)?+)?+")
#: Possessive repeats and bounded beginnings keep the search linear in long runs of letters.
#: Kind: pattern, least length, literals of which a lower-cased text with a match has at least one.
RULES = {
    "assign": (ASSIGN, 12, ("passw", "secret", "token", "api_key", "apikey")),
    "access": (r"AKIA[A-Z0-9]+", 18, ("akia",)),
    "hex": (r"[0-9a-f]{16,}", 16, ()),
    "private_key": (PRIVATE_KEY, 1, ("private key-----",)),
    "web_token": (r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]+", 1, ("eyj",)),
    "url_login": (r"[a-z][a-z0-9+]{0,30}+://[^\s:/@]++:[^\s:/@]++@", 1, ("://",)),
}
#: Kinds whose matches have fixed meaning for callers; the others only add spans.
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _matches(text: Column, kind: str) -> Column:
    """All leftmost, non-overlapping matches of a rule: their length, and that of the text since the one before."""
    pattern, least, literals = RULES[kind]

    def located(match: Column, gap: Column) -> Column:
        value = F.regexp_extract(match, ASSIGN, 2) if kind == "assign" else match
        return F.struct(F.lit(list(RULES).index(kind)).alias("rank"), F.lit(kind).alias("kind"), F.char_length(gap).alias("gap"),
                        F.char_length(match).alias("size"), (F.char_length(value) >= least).alias("counts"))

    # The text splits into one piece more than it has matches, which leaves a null match at the end.
    found = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1), located)
    likely = F.lit(False) if literals else text.rlike(pattern)
    for literal in literals:
        likely = likely | F.contains(F.lower(text), F.lit(literal))
    return F.when(likely, found).otherwise(F.array().cast("array<struct<rank:int,kind:string,gap:int,size:int,counts:boolean>>"))


def find_secrets(blobs: DataFrame) -> DataFrame:
    """``blob_id, spans`` for every row of ``blobs`` (``blob_id, text_``), by start and then in the order of ``RULES``.

    Places are running sums over a text's matches, so a text with very many takes no longer for each.
    """
    rows = blobs.select("blob_id", F.posexplode_outer(F.flatten(F.array(*(_matches(F.col("text_"), kind) for kind in RULES)))))
    rows = rows.select("blob_id", "pos", "col.*")
    along = Window.partitionBy("blob_id", "rank").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(along).cast("int")
    rows = rows.withColumn("end", end)
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "rank", "kind", "end")
    return rows.groupBy("blob_id").agg(F.sort_array(F.collect_list(F.when(F.col("counts"), span))).cast(SPANS).alias("spans"))


def scan(docs: DataFrame, ledger: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, blob_id, spans`` for every row of ``docs``, scanning only what ``ledger`` lacks.

    ``ledger`` is a folder in a store that all executors reach; it need not exist.
    A null text counts as empty.  Rows with equal texts share one scan.  If a scan
    is broken off, its batch is not visible and the next one repeats it.
    """
    spark = docs.sparkSession
    blobs = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text_")).withColumn(
        "blob_id", F.unhex(F.sha2("text_", 256)))
    paths = stored(blobs.select(key, "blob_id"), "blob-paths")
    fields = f"blob_id binary, rule_version string, spans {SPANS}"
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    known = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    done = (spark.read.schema(fields).parquet(ledger) if known else spark.createDataFrame([], fields)).filter(
        F.col("rule_version") == RULE_VERSION)
    unseen = paths.groupBy("blob_id").agg(F.min(key).alias("first_")).join(done, "blob_id", "left_anti")
    texts = blobs.join(unseen.withColumnRenamed("blob_id", "blob_"), (F.col("blob_id") == F.col("blob_"))
                       & F.col(key).eqNullSafe(F.col("first_")), "left_semi")
    find_secrets(texts.select("blob_id", "text_")).select("blob_id", F.lit(RULE_VERSION).alias("rule_version"), "spans") \
        .write.mode("append").parquet(ledger)
    found = spark.read.schema(fields).parquet(ledger).filter(
        (F.col("rule_version") == RULE_VERSION) & (F.size("spans") > 0)).dropDuplicates(["blob_id"])
    return paths.join(found.select("blob_id", "spans"), "blob_id", "left").select(
        key, "blob_id", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every stored document, scanned into a new ledger."""
    found = scan(documents(spark, folder, "doc_id", "text"), work_dir(spark, "secret-ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def redact(docs: DataFrame, ledger: str, key: str = "doc_id", text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs``, all columns in place, with every finding replaced by ``mark``; a null text stays null."""
    found = scan(docs, ledger, key, text).filter(F.size("spans") > 0).groupBy("blob_id").agg(F.first("spans").alias("spans"))
    before = Window.partitionBy("blob_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    rows = found.select("blob_id", F.posexplode("spans")).select("blob_id", "pos", "col.start", "col.end")
    rows = rows.withColumn("done", F.coalesce(F.max("end").over(before), F.lit(0)))  # a finding may begin inside an earlier one
    spans = rows.groupBy("blob_id").agg(F.sort_array(F.collect_list(F.struct("pos", "start", "end", "done"))).alias("spans"),
                                        F.max("end").alias("last"))

    def part(wide: Column, start: Column, size: Column) -> Column:
        return F.decode(F.substr(wide, 4 * start + 1, 4 * size), "UTF-32")

    def cleaned(wide: Column) -> Column:
        """The text from its form with four bytes for each character, where every place is found at once."""
        kept = F.transform("spans", lambda s: F.when(s["start"] >= s["done"], F.concat(
            part(wide, s["done"], s["start"] - s["done"]), F.lit(mark))).otherwise(""))
        return F.concat(F.array_join(kept, ""), part(wide, F.col("last"), F.octet_length(wide)))

    body = F.when(F.col("spans").isNull(), F.col("body")).otherwise(
        F.transform(F.array(F.encode("body", "UTF-32")), cleaned)[0])
    joined = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("body"),
                         F.unhex(F.sha2(text, 256)).alias("blob_id")).join(spans, "blob_id", "left")
    return joined.select(*(body.alias(text) if c == text else F.col(f"row.`{c}`") for c in docs.columns))
