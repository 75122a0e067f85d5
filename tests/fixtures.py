"""A small hand-made catalogue covering the document edge cases.

All names, titles and ids are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

from docfold.sources.catalog import TABLE_SCHEMAS

T0 = dt.datetime(2021, 1, 1)
T1 = dt.datetime(2021, 1, 2)

PEOPLE = [("p1", "Ann Lee"), ("p2", "Bob Ray"), ("p3", "Ann Lee"), ("p4", "Cy Fox"), ("p5", "Di Kay"),
          ("p6", None)]
GENRES = [("g1", "Action"), ("g2", "Drama"), ("g3", None)]
FILMS = [("f1", "The Jedi's Return", 8.6), ("f2", "Звёздные войны", None), ("f3", "Unsorted", 5.0),
         ("f4", "Namesakes", 7.0), ("f5", "Orphans", 1.0), ("f6", "Nameless", 2.0)]
PERSON_LINKS = [("f1", "p1", "actor"), ("f1", "p1", "actor"), ("f1", "p2", "writer"), ("f1", "p2", "director"),
                ("f1", "p4", "producer"), ("f3", "p2", "actor"), ("f4", "p1", "actor"), ("f4", "p3", "actor"),
                ("f5", "p9", "actor"), ("f6", "p6", "actor"), ("f6", "p4", "Actor"), ("f9", "p1", "actor")]
GENRE_LINKS = [("f1", "g1"), ("f1", "g2"), ("f2", "g2"), ("f4", "g1"), ("f5", "g9"), ("f6", "g3"), ("f9", "g1")]


def write_catalog(spark: SparkSession, folder: str, updated: dict | None = None,
                  cursors: list | None = None, link_changes: list | None = None) -> str:
    """Write the edge-case catalogue as Parquet tables under ``folder``.

    ``updated`` maps ids to a new ``updated_at``; every other row has T0.
    """
    updated = updated or {}

    def ts(key):
        return updated.get(key, T0)

    def write(name, rows):
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    write("film_work", [(fid, title, None, None, rating, "movie", T0, ts(fid)) for fid, title, rating in FILMS])
    write("person", [(pid, name, T0, ts(pid)) for pid, name in PEOPLE])
    write("genre", [(gid, name, None, T0, ts(gid)) for gid, name in GENRES])
    write("person_film_work", [(str(uuid.uuid4()), f, p, r, T0) for f, p, r in PERSON_LINKS])
    write("genre_film_work", [(str(uuid.uuid4()), f, g, T0) for f, g in GENRE_LINKS])
    write("link_changes", link_changes or [])
    write("sync_cursors", cursors if cursors is not None else
          [("person", T0, T0), ("genre", T0, T0), ("film_work", T0, T0)])
    return folder


def search_server(reject=None, status: int = 429):
    """A stand-in for a search server's bulk endpoint; ``reject(id, attempt)`` chooses the documents it refuses."""
    def answer(body: str, ids: list[str], attempt: int = 1) -> tuple[int, str]:
        assert body.endswith("\n") and body.count("\n") == 2 * len(ids)
        items = [{"_id": i, "status": status, "error": {"type": "refused", "reason": "made up for the test"}}
                 if reject and reject(i, attempt) else {"_id": i, "status": 201} for i in ids]
        return 200, json.dumps({"items": [{"index": item} for item in items]})
    return answer


class FolderServer:
    """A stand-in for a search server that keeps its index as files, so that all of Spark's processes reach it.

    It drops the first connection of each request whose first id is in ``drops``, after it took the documents, and
    refuses the ids in ``refuses`` for good.
    """

    def __init__(self, folder: Path, drops: str = "", refuses: tuple[str, ...] = ()):
        self.folder, self.drops, self.refuses = folder, drops, refuses

    def create_index(self, mapping: dict) -> bool:
        self.folder.mkdir(exist_ok=True)
        path = self.folder / "mapping"
        created = not path.exists()
        if created:
            path.write_text(json.dumps(mapping))
        return created

    def __call__(self, body: str, ids: list[str], attempt: int = 1) -> tuple[int, str]:
        declared = json.loads((self.folder / "mapping").read_text())["mappings"]["properties"]
        items, lines = [], iter(body.splitlines())
        for line in lines:
            (action, target), = json.loads(line).items()
            doc = json.loads(next(lines)) if action == "index" else None
            assert doc is None or (doc.keys() <= declared.keys() and doc["id"] == target["_id"])
            if target["_id"] in self.refuses:
                items.append({action: {**target, "status": 400, "error": {"type": "refused", "reason": "made up for the test"}}})
            else:
                (self.folder / f"{target['_id']}.json").write_text(json.dumps(doc))
                items.append({action: {**target, "status": 200}})
        if attempt == 1 and ids[0] in self.drops:
            raise ConnectionResetError("dropped for the test")
        return 200, json.dumps({"items": items})

    def documents(self) -> dict[str, dict]:
        found = {path.stem: json.loads(path.read_text()) for path in self.folder.glob("*.json")}
        return {film: doc for film, doc in found.items() if doc}
