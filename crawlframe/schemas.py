"""Fixed schemas of the tables the jobs read and write.

Stage tables are always read back with these schemas, so a partition value
such as an all-numeric TLD never turns into an integer column.
"""

from pyspark.sql import types as T

URL_INDEX = T.StructType([
    T.StructField("url_surtkey", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("url_host_name", T.StringType()),
    T.StructField("url_host_tld", T.StringType()),
    T.StructField("url_host_registered_domain", T.StringType()),
    T.StructField("url_protocol", T.StringType()),
    T.StructField("url_port", T.IntegerType()),
    T.StructField("url_path", T.StringType()),
    T.StructField("url_query", T.StringType()),
    T.StructField("fetch_time", T.TimestampType()),
    T.StructField("fetch_status", T.IntegerType()),
    T.StructField("fetch_redirect", T.StringType()),
    T.StructField("content_digest", T.StringType()),
    T.StructField("content_mime_type", T.StringType()),
    T.StructField("content_mime_detected", T.StringType()),
    T.StructField("content_charset", T.StringType()),
    T.StructField("content_languages", T.StringType()),
    T.StructField("content_truncated", T.StringType()),
    T.StructField("warc_filename", T.StringType()),
    T.StructField("warc_record_offset", T.LongType()),
    T.StructField("warc_record_length", T.LongType()),
    T.StructField("warc_segment", T.StringType()),
    T.StructField("crawl", T.StringType()),
    T.StructField("subset", T.StringType()),
])

CDX_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Every CDX field is read as a JSON string: a typed schema would turn quoted
# numbers into NULL, and inference costs a pass over the data.
CDX_JSON = T.StructType([
    T.StructField(name, T.StringType())
    for name in ["urlkey", "timestamp", "url", "mime", "mime-detected", "status", "digest",
                 "length", "offset", "filename", "redirect", "languages", "encoding"]
])

WARC_RECORDS = T.StructType([
    T.StructField("warc_filename", T.StringType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_length", T.LongType()),
    T.StructField("record", T.BinaryType()),
])

LANG_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])

STOP_WORDS = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("word", T.StringType()),
])

# Pointer rows selected from the index.
OFFSETS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("tld", T.StringType()),
    T.StructField("crawl", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("warc_filename", T.StringType()),
    T.StructField("warc_record_offset", T.LongType()),
    T.StructField("warc_record_length", T.LongType()),
    T.StructField("content_mime_detected", T.StringType()),
])

# Pointer rows from the CDX route: a status text instead of the MIME type.
CDX_OFFSETS = T.StructType([f for f in OFFSETS.fields if f.name != "content_mime_detected"]
                           + [T.StructField("status", T.StringType())])

CDX_VALIDATED = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("warc_filename", T.StringType()),
    T.StructField("warc_record_offset", T.LongType()),
    T.StructField("warc_record_length", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("status", T.StringType()),
])

# The common pointer shape fed to the fetch-and-parse job.
POINTERS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("tld", T.StringType()),
    T.StructField("crawl", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("warc_filename", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("length", T.LongType()),
])

CURATED = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("tld", T.StringType()),
    T.StructField("crawl", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("lang", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("outlinks", T.ArrayType(T.StringType())),
    T.StructField("digest", T.StringType()),
    T.StructField("warc_filename", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("parse_errors", T.StringType()),
])

CURATED_COLUMNS = [f.name for f in CURATED.fields]

# Decoded archive record, as produced by the Arrow decoding pass.
WARC_RESPONSE = T.StructType([
    T.StructField("warc_type", T.StringType()),
    T.StructField("target_uri", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

VOCABULARY = T.StructType([
    T.StructField("term_id", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("doc_freq", T.LongType()),
])

EDGES = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("dst_domain", T.StringType()),
    T.StructField("weight", T.LongType()),
])
