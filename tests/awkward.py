"""Synthetic input tables for the tests, with malformed text, ties and missing values in most rows."""

import csv
import io
import json
from datetime import datetime, timedelta
from random import Random

from fieldstrata.functions.names import base_of_name
from fieldstrata.variables import (
    AMOUNT_VARIABLES,
    CODED_VARIABLES,
    COUNT_VARIABLES,
    FIELD_VARIABLES,
    NUMERIC_VARIABLES,
)
from tests.support import FORM_COLUMNS, make_model_file_row, add_sequential_ids

FORM_IDS = range(1, 9)
CLASSES = ["c", "a", "é b"]
LEVELS = {
    "livelihood": ["trade", "farming", "l'été", "NULL"],
    "education": ["none", "higher", "07"],
    "water_source": ["well", "privée"],
    "has_phone": ["false", "true"],
}
STRATA = ["urban"] * 5 + ["rural"] * 5 + ["Urban", "single", "", " ", None]
VERSIONS = ["v9", "v10", "01", "révision 2:b/3 %41"]
EDGE_CASE_TEXT = [None, " ", "Trade", "trade ", "prive\u0301e", "\t"]
REMARKS = [
    None,
    'said "no",\n\nleft',
    " padded ",
    "back\\slash\\",
    "\\N",
    "NaN",
    "#1",
    "a\r\nb\rc",
    '"',
    "🌧" * 20_000,
]


def random_tree(random: Random, max_depth: int) -> dict:
    """Generate a decision tree with tied class counts, repeated split variables, absent levels and shuffled nodes."""
    model = {
        "ylevels": random.sample(CLASSES, 3),
        "xlevels": {},
        "csplit": [],
        "nodes": [],
    }
    pending_ids = [1]
    while pending_ids:
        node_id = pending_ids.pop()
        counts = random.choice(
            [[57, 43, 0], [5, 5, 5], [0, 7, 7], [1, 2, 97], [56, 4, 40]]
        )
        node = {"id": node_id, "var": "<leaf>", "counts": counts}
        if node_id < 2 ** max_depth and (node_id < 4 or random.random() < 0.7):
            node["var"] = variable = random.choice(
                [*NUMERIC_VARIABLES, *LEVELS, "livelihood", "livelihood", "age"]
            )
            if variable in LEVELS:
                model["xlevels"][variable] = levels = LEVELS[variable]
                model["csplit"].append([random.choice([1, 1, 2, 3, 3]) for _ in levels])
                node |= {"ncat": len(levels), "index": len(model["csplit"])}
            else:
                node |= {
                    "ncat": random.choice([-1, 1]),
                    "index": random.choice([0, 2, 2.5, 4]),
                }
            pending_ids += [2 * node_id, 2 * node_id + 1]
        model["nodes"].append(node)
    random.shuffle(model["nodes"])
    return model


def _random_dataset_files(random: Random) -> list[dict]:
    def make_trees(*names: str, depth: int = 4) -> list[tuple]:
        return [(name, random_tree(random, depth)) for name in names]

    survey = [("survey.parquet", None)]
    strata_names = ("cart_urban.json", "x_cart_rural.json")
    truncated_tree = [("cart_urban.json", json.dumps(random_tree(random, 2))[:-9])]
    versions = [
        (1, "v10", 1, make_trees("cart.json") + survey),
        (1, "v9", 2, make_trees(*strata_names, "old_cart_urban.json") + survey),
        (2, "01", 1, make_trees(*strata_names)),
        (
            2,
            VERSIONS[3],
            1,
            make_trees("tuned.cart.json", *strata_names, "rural_cart.json") + survey,
        ),
        (3, "v9", 1, make_trees("cart.json") + survey),
        (3, "v10", 2, truncated_tree + make_trees(*strata_names) + survey),
        (4, "v9", 3, make_trees("cart.json", depth=0)),
        (
            4,
            "v10",
            2,
            make_trees("cart_urban.json", "CART.JSON") + [("cart.json", "{}")],
        ),
        (4, "01", 1, make_trees(*strata_names)),
        (5, "01", 1, make_trees(*strata_names, depth=5) + survey),
        (6, "v9", 1, make_trees("cart_rural.json") + [("notes.txt", "hello")] + survey),
        (
            7,
            "v10",
            1,
            make_trees("cart_urban.json", depth=0)
            + make_trees("cart_rural.json")
            + survey,
        ),
        (9, "v9", 1, make_trees("cart.json") + survey),
    ]
    files = [
        (name, model, form, version, day)
        for form, version, day, entries in versions
        for name, model in entries
    ]
    return [
        make_model_file_row(file_id, *file)
        for file_id, file in enumerate(files, start=1)
    ]


def random_respondent(random: Random) -> dict:
    pick = random.choice
    return {
        "form_id": pick([1, 1, 1, 2, 5, *FORM_IDS]),
        "version_name": pick(VERSIONS),
        "strata": pick(STRATA),
        "district": pick(["north", "south", None]),
        "cluster_id": pick([1, 1, 2, 3, None]),
        "weight": pick(
            [1.0, 2.5, 0.25, 3.0, 0.0, -1.0, float("nan"), float("inf"), None]
        ),
        **{name: pick([0, 1, 2, 3, 4, 4, 999, -1, None]) for name in COUNT_VARIABLES},
        **{
            name: pick([0.0, -0.0, 2.0, 2.5, 2.5, 3.0, 4.0, 1e12, float("nan"), None])
            for name in AMOUNT_VARIABLES
        },
        **{
            name: pick(LEVELS[name] * 6 + EDGE_CASE_TEXT + [""])
            for name in CODED_VARIABLES
        },
        "has_phone": pick([True, False, True, False, None]),
        "assets": pick(
            ["tv", " tv  radio tv ", "tv,radio", "Radio tv_dish", "", "  ", None]
        ),
        "occupation": pick(["4.0", "07", "-1", "7", "7", None] * 4 + ["1.5", "1e3"]),
        "known_segment": pick([*CLASSES, *CLASSES, "unknown", None]),
    }


def _random_standard_cells(random: Random) -> dict:
    pick = random.choice
    timestamp = datetime(
        2024, pick([1, 3, 4, 5, 6]), pick([1, 10, 30]), pick([0, 12, 23])
    )
    invalid_timestamps = [
        None,
        "2024-02-30 10:00:00",
        "2024-01-03T12:59:07",
        "2024-1-3 1:02:03",
        f"{timestamp}\n",
    ]
    invalid_numbers = ["1,5", "1e3", " 4", "NaN", ".5", "٣"]
    return {
        "id_du_formulaire": pick(
            [*map(str, range(40)), *["1"] * 15, "001", None, "1\n", "-1", "9" * 19]
        ),
        "version_du_formulaire": pick(["001", None]),
        "date_de_creation": pick(
            [str(timestamp)] * 30 + ["1970-01-01 00:00:00", None, None, "hier"]
        ),
        "date_de_modification": pick([str(timestamp)] * 60 + invalid_timestamps),
        "cree_par": pick(["team", "team", "Team", "solo", None]),
        "latitude": pick(
            ["0", "-0.1", "0.25", "90", "91", None] * 20 + invalid_numbers
        ),
        "longitude": pick(["0", "-0.0", "-180", "17.3", None] * 20 + invalid_numbers),
        "altitude": pick(["012.5", None]),
        "precision": pick(["5", None]),
    }


def _random_answer_text(random: Random, variable: str) -> str | None:
    if variable in NUMERIC_VARIABLES:
        return random.choice(
            ["0", "02", "2.5", "4.0", "-1", "30"] * 3 + ["2,5", "1e1", " ", "4 ", None]
        )
    texts = {
        "location": [stratum or None for stratum in STRATA],
        "assets": ["tv", "tv  boat boat", " "],
    }
    return random.choice(
        texts.get(variable)
        or LEVELS.get(variable, ["weaver", "cook"]) * 6 + EDGE_CASE_TEXT
    )


def _random_form_cells(random: Random, names) -> dict:
    is_filled = {
        name: name == "location_w4k2" or random.random() < 0.7 for name in names
    }
    return {
        name: (
            _random_answer_text(random, base_of_name(name)) if is_filled[name] else None
        )
        for name in names
    }


def _random_submissions(random: Random) -> list[dict]:
    rows = []
    for seq in range(1, 700):
        received_at = datetime(
            2024,
            random.randint(1, 6),
            random.choice([1, 2, 11]),
            random.choice([0, 12]),
        )
        form_id = (
            random.choice([1, 1, 1, 2, 5, *FORM_IDS])
            if received_at.month > 4
            else random.choice([1, 1, 2, 3])
        )
        envelope = {
            "seq": seq,
            "form_id": form_id,
            "received_at": received_at,
            "is_deleted": random.random() < 0.2,
        }
        remarks = random.choices(REMARKS, [10] * (len(REMARKS) - 1) + [1])[0]
        rows.append(
            envelope
            | _random_standard_cells(random)
            | _random_form_cells(random, FORM_COLUMNS)
            | {"remarks": remarks}
        )
    rows += random.sample(rows, 40) + [
        rows[0] | {"seq": 1_000, "form_id": 10, "id_du_formulaire": None}
    ]
    random.shuffle(rows)
    return rows


def _random_export_body(random: Random, n_records: int) -> str:
    column_map = {
        "ID du formulaire": "id_du_formulaire",
        " Version du formulaire ": "version_du_formulaire",
        "Date de cre\u0301ation": "date_de_creation",
        "DATE - DE - MODIFICATION": "date_de_modification",
        "Créé par": "cree_par",
        "Latitude": "latitude",
        "Longitude": "longitude",
        "Altitude": "altitude",
        "Précision": "precision",
    }
    extras = [
        "age",
        'Cœur, de "village"\n?',
        "Note",
        "notebook_e5",
        "Form ID",
        "id",
        "a _b",
        "file_id",
        "1st",
    ]
    header = [
        *column_map,
        *random.sample(FORM_COLUMNS[:14], 6),
        *random.sample(extras, 3),
        "remarks",
    ]
    if n_records < 100:
        header = random.choice(
            [header] * 12
            + [header[1:], [*header, "%"], [*header, "Remarks"], header * 2]
        )
    header = random.sample(header, len(header))
    buffer = io.StringIO()
    line_ending = random.choice(["\n", "\r\n"])
    quoting = random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    writer.writerow(header)
    for _ in range(n_records):
        form_cells = _random_form_cells(random, header) | {
            "remarks": random.choice(REMARKS[:-1])
        }
        standard_cells = _random_standard_cells(random)
        record = [
            standard_cells[column_map[name]] if name in column_map else form_cells[name]
            for name in header
        ]
        writer.writerow(random.choice([record] * 15 + [record[:-1], [*record, None]]))
        buffer.write(random.choice(["", "", "", line_ending]))
    return random.choice(["", "\ufeff"]) + buffer.getvalue().removesuffix(
        random.choice(["", line_ending])
    )


def _random_export_files(random: Random) -> list[dict]:
    bodies = [
        _random_export_body(random, n_records)
        for n_records in [0, 1, 255, 256, 600, *[6] * 60]
    ]
    bodies += [
        bodies[9],
        None,
        "",
        "\ufeff\r\n\n",
        "<html><body>Service busy</body></html>\n",
        'only\n""\nx',
    ]
    files = [
        {
            "form_id": random.choice([1, 1, 1, 2, 8]),
            "fetched_at": datetime(2024, random.randint(1, 6), 1),
            "is_deleted": random.random() < 0.2,
            "body": body,
        }
        for body in bodies
    ]
    return add_sequential_ids("file_id", files)


def _random_form_fields(random: Random) -> list[dict]:
    types = [
        "integer",
        "text",
        "decimal",
        "calculate",
        "select_one x",
        "select_multiple y",
        "note",
        "Text",
        None,
    ]
    fields = [
        {"form_id": 1, "form_version": "2", "field_type": "text", "field_name": name}
        for name in FORM_COLUMNS
    ]
    for form_id in FORM_IDS[1:-1]:
        for name in [*random.sample(FORM_COLUMNS, 20), None, "_x"]:
            version = random.choice(["1", "2"])
            field_type = random.choice(types)
            fields.append(
                {
                    "form_id": form_id,
                    "form_version": version,
                    "field_type": field_type,
                    "field_name": name,
                }
            )
    return add_sequential_ids("row_id", fields)


def _random_sheets(random: Random) -> dict[str, list[dict]]:
    pick = random.choice

    def make_row(**cells) -> dict:
        labels = {
            name: pick([f"{name} {random.random():.3f}", " ", None])
            for name in ("label_en", "label_fr")
        }
        return {"form_id": pick([1, 1, 2, 3, 4, 5, 6]), **labels, **cells}

    def pick_sheet() -> str:
        return pick(["main"] * 5 + ["screening"])

    types = [
        "integer",
        "decimal",
        "text",
        "select_one",
        "select_one",
        "select_multiple",
        "Integer",
        None,
    ]
    choices = [
        (name, level)
        for name, levels in LEVELS.items()
        for level in [*levels, "other", None]
    ]
    choices += [
        ("assets", "tv"),
        ("assets", "radio"),
        ("location", "urban"),
        (None, "x"),
    ]

    def make_config() -> dict | None:
        pairs = [
            {
                "old_code": pick(["trade", "none", "well", " ", None]),
                "new_code": pick(["farming", "none", None]),
            }
        ]
        formulas = [
            "spend / hh_size",
            "savings - spend",
            "-2.5 * age",
            "clinic_km + 1",
            "spend/2",
            "rooms + 1",
        ]
        config = {
            "src_question": pick(
                [*AMOUNT_VARIABLES, *CODED_VARIABLES] * 2
                + ["age", "has_phone", "roof", None]
            ),
            "constant": pick(["03", "2.5", "true", "trade", " ", None]),
            "formula": pick([*formulas, None]),
            "recodes": pick(
                [
                    pairs,
                    [*pairs, None, {"old_code": "trade", "new_code": "NULL"}],
                    [],
                    None,
                ]
            ),
        }
        return pick([config] * 12 + [None])

    rules = {
        1: "age >= 18 and consent != 'no' and age != 20.0",
        2: "area = 'urban' and age < 18.5",
        3: "age >= 18 or age < 3",
        4: "  ",
        6: "residence != 'rural' and age <= 18 and age > -1",
    }
    settings = [
        (5, "typing_group_relevant", "age = 1"),
        (5, "typing_group_relevant", None),
        (1, None, "x"),
    ]
    settings += [
        (form_id, "typing_group_relevant", rule) for form_id, rule in rules.items()
    ]
    settings += [
        (form, "location_in_screening", name)
        for form, name in {1: "area", 5: "residence", 7: "zone"}.items()
    ]
    kinds = ["calculate", "recode", "hide"] * 3 + ["split", None]
    sheets = {
        "config_questions": [
            make_row(
                sheet=pick_sheet(),
                variable=pick([*FIELD_VARIABLES, "Age", None]),
                question_type=pick(types),
            )
            for _ in range(170)
        ],
        "config_choices": [
            make_row(
                sheet=pick_sheet(), **dict(zip(("variable", "choice"), pick(choices)))
            )
            for _ in range(260)
        ],
        "config_segments": [
            make_row(segment=pick([*CLASSES, None])) for _ in range(30)
        ],
        "config_options": [
            {
                "form_id": pick([1, 2, 3, 4, 5, 6]),
                "option_kind": pick(kinds),
                "config": make_config(),
            }
            for _ in range(90)
        ],
        "config_settings": [
            dict(zip(("form_id", "setting", "setting_value"), entry))
            for entry in settings
        ],
    }
    return {name: add_sequential_ids("row_id", rows) for name, rows in sheets.items()}


def _random_node_answers(random: Random) -> list[dict]:
    pick = random.choice
    answers = [
        {
            "respondent_id": pick([*range(1, 30), 9_999]),
            "form_id": pick([1, 1, 2, 3, 5]),
            "tree": pick(["urban", "rural", "single"]),
            "node_no": pick([1, 1, 1, 2, 2, 3, 3, *range(16), 2**40]),
            "variable": pick(["age", "livelihood"]),
            "answer": _random_answer_text(
                random, pick(["age", "age", *LEVELS, "livelihood"])
            ),
            "answered_at": pick(
                [
                    datetime(2024, 1, 1)
                    + timedelta(microseconds=random.getrandbits(40)),
                    None,
                ]
            ),
        }
        for _ in range(2_500)
    ]
    answers = add_sequential_ids("answer_id", answers)
    return random.sample(answers, len(answers)) + answers[:50]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    random = Random(seed)
    screenings = [
        {
            "respondent_id": random.choice([*range(1, 620), *[1] * 200, None]),
            "age": random.choice([17, 18, 19, 20, 40, None]),
            "area": random.choice(STRATA),
            "residence": random.choice(STRATA),
            "consent": random.choice(["yes", "yes", "no", "No", " ", None]),
        }
        for _ in range(1_200)
    ]
    return {
        "dataset_files": _random_dataset_files(random),
        "respondents": add_sequential_ids(
            "respondent_id", [random_respondent(random) for _ in range(600)]
        ),
        "screenings": add_sequential_ids("screening_id", screenings),
        "submissions": _random_submissions(random),
        "export_files": _random_export_files(random),
        "form_fields": _random_form_fields(random),
        "node_answers": _random_node_answers(random),
        **_random_sheets(random),
    }
