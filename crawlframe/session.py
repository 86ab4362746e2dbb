"""Session helpers: the shared work folder and shipping the package to workers."""

from __future__ import annotations

import hashlib
import inspect
import json
import os
import re
import tempfile
import zipfile
from collections.abc import Callable
from functools import cache
from types import CodeType, FunctionType, ModuleType

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

_SHIPPED_ATTR = "_crawlframe_shipped"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach; it is
    read from the session and never replaced. Only a local-mode session with no
    setting (tests, a laptop) gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    own = tempfile.mkdtemp(prefix="crawlframe-")
    sc.setCheckpointDir(own)
    return sc.getCheckpointDir().rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder for stage tables, next to (not inside) Spark's own checkpoint files."""
    root = checkpoint_root(spark)
    return root + "/crawlframe-work"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on executors can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def fingerprint(*parts) -> str:
    """Short stable digest of the arguments, for naming stage folders."""
    text = json.dumps(parts, sort_keys=True, default=str)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def input_signature(path: str) -> list:
    """Name, size and modification time of every file under ``path``, in any store that Spark reads."""
    spark = SparkSession.getActiveSession()
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return [(path, None, None)]
    found, files = [], fs.listFiles(target, True)
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


@cache
def _source(code) -> str:
    return inspect.getsource(code)


def _names(code: CodeType) -> set[str]:
    """Global and attribute names in ``code``, functions defined within it included."""
    return set(code.co_names).union(*(_names(c) for c in code.co_consts if isinstance(c, CodeType)))


def code_version(function: Callable) -> str:
    """Digest of what ``function`` runs of this package: its own code, and all functions, classes and constants that it reaches.

    A stage named by it is built anew when its own code changes, and kept when other code does.
    """
    package = __name__.partition(".")[0]
    found, todo, seen = set(), [function], set()
    while todo:
        item = todo.pop()
        if isinstance(item, (str, bytes, int, float, bool, DataType, type(None))):
            found.add(repr(item))
        elif isinstance(item, re.Pattern):
            found.add(repr((item.pattern, item.flags)))
        elif isinstance(item, dict):
            todo += [*item, *item.values()]
        elif isinstance(item, (list, tuple, set, frozenset)):
            todo += item
        elif (getattr(item, "__module__", None) or "").partition(".")[0] != package or id(item) in seen:
            continue
        elif isinstance(item, type):
            seen.add(id(item))
            found.add(_source(item))
            todo += [v for v in vars(item).values() if isinstance(v, FunctionType)]
        elif isinstance(inner := inspect.unwrap(item), FunctionType):
            seen.add(id(item))
            if inner.__code__.co_filename.startswith("<"):  # a generated method, which has no source of its own
                continue
            found.add(_source(inner.__code__))
            names, known = _names(inner.__code__), inner.__globals__
            for value in (known[n] for n in names if n in known):
                todo += [vars(value)[n] for n in names if n in vars(value)] if isinstance(value, ModuleType) else [value]
            todo += [c.cell_contents for c in inner.__closure__ or () if callable(c.cell_contents)] + list(inner.__defaults__ or ())
        else:  # an object, such as a set of limits
            todo.append(type(item))
    return hashlib.sha1("\0".join(sorted(found)).encode("utf-8")).hexdigest()


def ship_package(spark: SparkSession) -> None:
    """Make ``crawlframe`` importable in Python workers (once per context)."""
    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_ATTR, False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zdir = tempfile.mkdtemp(prefix="crawlframe-pkg-")
    zpath = os.path.join(zdir, "crawlframe.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, files in os.walk(pkg_dir):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    arc = os.path.join("crawlframe", os.path.relpath(full, pkg_dir))
                    zf.write(full, arc)
    sc.addPyFile(zpath)
    setattr(sc, _SHIPPED_ATTR, True)


def get_or_create(app_name: str = "crawlframe", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (UTC, AQE, Arrow)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    spark = (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark
