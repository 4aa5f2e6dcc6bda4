"""Naive pure-Python reference implementations used to verify the library's results."""

import csv
import io
import json
import re
import unicodedata
from collections import defaultdict
from datetime import datetime

from fieldstrata.sources.tables import STANDARD_COLUMNS
from fieldstrata.variables import (
    AMOUNT_VARIABLES,
    CODED_VARIABLES,
    COUNT_VARIABLES,
    FLAG_VARIABLES,
)
from tests.support import read_rows, run_sql

csv.field_size_limit(2**30)

NUMBER_PATTERN = re.compile(r"-?[0-9]+(\.[0-9]+)?")
COPIES = ("id", "form_version", "created_at", "updated_at", "created_by")


def is_missing(value) -> bool:
    return (
        value is None
        or value != value
        or (isinstance(value, str) and not value.strip(" "))
    )


def group_rows(rows, *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def slug(header: str) -> str:
    result, in_separator = "", False
    for character in unicodedata.normalize("NFD", header).lower():
        if unicodedata.category(character) == "Mn":
            continue
        is_word_char = character.isascii() and (character.isalnum() or character == "_")
        result += character if is_word_char else "" if in_separator else "_"
        in_separator = not is_word_char
    return result.strip("_")


def parse_csv_records(body: str | None) -> list[list[str]]:
    """Parse CSV text, masking lone carriage returns so that ``csv.reader`` does not treat them as record terminators."""
    text = re.sub(r"\r(?!\n)", "\ue000", (body or "").removeprefix("\ufeff"))
    reader = csv.reader(io.StringIO(text, newline=""))
    return [
        [value.replace("\ue000", "\r") for value in record]
        for record in reader
        if record
    ]


def parse_timestamp(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return timestamp if f"{timestamp:%Y-%m-%d %H:%M:%S}" == text else None


def is_valid(row: dict) -> bool:
    return bool(
        re.fullmatch("[0-9]{1,18}", row["id_du_formulaire"] or "")
        and parse_timestamp(row["date_de_modification"])
        and (
            row["date_de_creation"] is None or parse_timestamp(row["date_de_creation"])
        )
        and all(
            row[name] is None or NUMBER_PATTERN.fullmatch(row[name])
            for name in STANDARD_COLUMNS[5:]
        )
    )


def clean_exports(data_dir: str) -> list[dict]:
    """Return each export file with its ``outcome``, ``n_records``, ``n_ragged`` and ``accepted`` records."""
    questions_by_form = defaultdict(set)
    for (form_id,), fields in group_rows(
        read_rows(data_dir, "form_fields"), "form_id"
    ).items():
        latest_version = max(field["form_version"] for field in fields)
        for field in fields:
            is_question = re.fullmatch(
                "select.*|calculate|integer|text|decimal", field["field_type"] or ""
            )
            if field["form_version"] == latest_version and is_question:
                questions_by_form[form_id] |= set(
                    re.findall("^(.+)_", field["field_name"] or "")
                )

    files = read_rows(data_dir, "export_files")
    for file in files:
        header, *records = parse_csv_records(file["body"]) or [None]
        file |= {
            "outcome": "empty",
            "n_records": len(records),
            "n_ragged": 0,
            "accepted": [],
        }
        if header is None:
            continue
        base_names = [name[: max(name.rfind("_"), 0)] for name in header]
        coalesced_names = set(base_names) & questions_by_form[file["form_id"]]
        source_indices = {
            name: [index]
            for index, name in enumerate(header)
            if base_names[index] not in coalesced_names
        }
        source_indices |= {
            name: [
                index for index, base_name in enumerate(base_names) if base_name == name
            ]
            for name in coalesced_names
        }
        columns = [
            (slug(name), indices)
            for name, indices in source_indices.items()
            if "note" not in name
        ]
        slugs = {name for name, _ in columns if name}
        if (
            len(set(header)) < len(header)
            or len(slugs) < len(columns)
            or not slugs >= set(STANDARD_COLUMNS)
        ):
            file["outcome"] = "bad_header"
            continue
        file["outcome"] = "accepted"
        for record_no, record in enumerate(records, start=1):
            if len(record) != len(header):
                file["n_ragged"] += 1
                continue
            row = {
                name: next(filter(None, (record[index] for index in indices)), None)
                for name, indices in columns
            }
            if is_valid(row):
                answers = {
                    name: value
                    for name, value in row.items()
                    if name not in STANDARD_COLUMNS + COPIES
                }
                key_fields = {
                    "record_no": record_no,
                    "id": int(row["id_du_formulaire"]),
                }
                file["accepted"].append(
                    key_fields
                    | {
                        "at": parse_timestamp(row["date_de_modification"]),
                        "answers": answers,
                    }
                )
    return files


def get_hidden_questions(data_dir: str) -> set[tuple[int, str]]:
    value_patterns = dict.fromkeys(COUNT_VARIABLES, "[0-9]{1,18}") | dict.fromkeys(
        AMOUNT_VARIABLES, NUMBER_PATTERN.pattern
    )
    value_patterns |= dict.fromkeys(CODED_VARIABLES, "(?s).*[^ ].*") | dict.fromkeys(
        FLAG_VARIABLES, "true|false"
    )
    options = [
        row | (row["config"] or {}) for row in read_rows(data_dir, "config_options")
    ]
    return {
        (option["form_id"], option["src_question"])
        for option in options
        if option["option_kind"] == "hide"
        and option.get("src_question") in value_patterns
        if re.fullmatch(
            value_patterns[option["src_question"]], option["constant"] or ""
        )
    }


class ReferenceModel:
    """A decision tree parsed from a model file that scores one respondent at a time."""

    def __init__(self, content: dict | str):
        self.content = json.loads(content) if isinstance(content, str) else content
        self.nodes = {node["id"]: node for node in self.content["nodes"]}

    def is_leaf(self, node_id: int) -> bool:
        return self.nodes[node_id]["var"] == "<leaf>"

    def top_class(self, node_id: int) -> str:
        counts = self.nodes[node_id]["counts"]
        return self.content["ylevels"][counts.index(max(counts))]

    def child(self, node_id: int, answer) -> int | None:
        node = self.nodes[node_id]
        if node["ncat"] <= 1:
            goes_left = (
                answer < node["index"]
                if node["ncat"] == -1
                else answer >= node["index"]
            )
            return 2 * node_id + (not goes_left)
        direction_by_level = dict(
            zip(
                self.content["xlevels"][node["var"]],
                self.content["csplit"][int(node["index"]) - 1],
            )
        )
        level = json.dumps(answer) if isinstance(answer, bool) else answer
        return {1: 2 * node_id, 3: 2 * node_id + 1}.get(direction_by_level.get(level))

    def walk(self, respondent: dict) -> tuple[int, str]:
        node_id = 1
        while not self.is_leaf(node_id):
            answer = respondent.get(self.nodes[node_id]["var"])
            if is_missing(answer):
                return node_id, "missing_answer"
            if self.child(node_id, answer) is None:
                return node_id, "dead_end"
            node_id = self.child(node_id, answer)
        return node_id, "leaf"

    def preorder(self, node_id: int = 1) -> list[int]:
        descendants = (
            []
            if self.is_leaf(node_id)
            else self.preorder(2 * node_id) + self.preorder(2 * node_id + 1)
        )
        return [node_id, *descendants]


def path_to(node_id: int) -> list[int]:
    return [node_id >> shift for shift in reversed(range(node_id.bit_length()))]


def load_usable_versions(data_dir: str, versions_sql: str) -> list[dict]:
    """Return the usable dataset versions, each with its ``models`` keyed by role."""
    body_by_file_id = {
        file["file_id"]: file["body"] for file in read_rows(data_dir, "dataset_files")
    }
    roles_by_layout = {"single": ["single"], "stratified": ["rural", "urban"]}
    return [
        version
        | {
            "models": {
                role: ReferenceModel(body_by_file_id[version[f"{role}_file_id"]])
                for role in roles_by_layout[version["layout"]]
            }
        }
        for version in run_sql(versions_sql, data_dir)
        if version["layout"] in roles_by_layout
    ]
