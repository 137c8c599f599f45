"""Small synthetic test tables with a high proportion of edge cases.

A third of the rows share one code, line ids are sparse and partly negative, and the text is
deliberately corrupted with quotes, backslashes, line breaks and stray whitespace.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from crisol.specs import COMUNICACIONES, SAP, SOURCES, WEBREDES
from tests.support import RECORD_SCHEMA, extract_schema, raw_schema

HOT_CODE = "200"
EDGE_CASE_CODES = [
    None,
    "",
    "NA",
    "na",
    " ",
    "0201",
    "201 ",
    "201.0",
    "000",
    "ñ:1",
    "20\n1",
]
DAYS = [date(2024, 2, 29), *(date(2024, 3, day) for day in (1, 3, 9, 10))]

BLANKS = [None, None, "", "NA"]
TEXTS = [
    "a",
    "b",
    "A",
    " ",
    "na",
    "NA ",
    " a",
    'x,"y"',
    '"',
    "\\",
    "a\\",
    "l\nl",
    "r\r\n",
    "\t",
    "é🌸",
]
NAMES = [
    "CREMA AZUL",
    "crema  azul ",
    "CREMA AZÚL",
    "CREMA AZU",
    "KREMA AZULL",
    "X",
    "XY",
    " ",
    "na",
]
NUMBERS = [
    "1",
    " 2,5 ",
    "0",
    "0.000",
    "1.250,5",
    "12.",
    "-3",
    "1e3",
    "７",
    "1234567890123",
    "4\n",
]
UNITS = ["MM", "cm", " M ", "ml", "CM3", "L", "g", "KG", "oz"]
LINKS = [
    "https://video.example/watch?v=abcdefghijk",
    "https://www.video.example/watch?v=abcdefghijk&list=ABCDEFGHIJK",
    "http://clip.example/abcde ghijk?t=1",
    "https://clip.example/abcdefghijk\n",
    "https://clip.example/abcdefghijk#t=1",
    "https://clip.example/abcdefghijñ",
    "abcdefghijk",
]
SPECIAL_VALUES = {
    "desproductosap": NAMES,
    "desnombreproducto": NAMES,
    "deslinkvideo0": LINKS,
    "destallamedida": [
        "Frasco Medidas 1\nMedidas 2",
        "medidas 3",
        "ñSubMedidas",
        "Medidas",
    ],
    "codean13": [
        "4006381333931",
        "4006381333932",
        "0" * 13,
        "4006381333931\n",
        *TEXTS * 2,
    ],
    "peticionborrado": ["X", "x", "X "],
    "destip0": ["x" * 1500, "x" * 1501, "é" * 751, *TEXTS],
    "desmaterialmedida": ["🌸" * 376, *TEXTS[:3]],
    **dict.fromkeys(
        ("codmarca", "codlinea", "codcategoria", "codtipo"), ["1", "2", "1 "]
    ),
    **dict.fromkeys(
        ("largo", "ancho", "alto", "volumen", "pesobruto"), NUMBERS + ["7", "9.5"] * 4
    ),
    **dict.fromkeys(("unidadlongitud", "unidadvolumen", "unidadpeso"), UNITS),
}


class _TestDataGenerator(random.Random):
    def code(self, valid_codes):
        draw = self.random()
        if draw < 1 / 3:
            return HOT_CODE
        return (
            self.choice(EDGE_CASE_CODES)
            if draw < 0.45
            else str(self.choice(valid_codes))
        )

    def value(self, name):
        if name == "codproductogenerico":
            return self.choice([None, "NA", *map(str, range(200, 228))])
        if self.random() < 0.4:
            return self.choice(BLANKS)
        if name == "codcuc":
            return f"P{self.randrange(150)}"
        value_pools = (
            values
            for prefix, values in SPECIAL_VALUES.items()
            if name.startswith(prefix)
        )
        return self.choice(next(value_pools, TEXTS))

    def rows(self, fields, count, valid_codes):
        """Generate random rows, including exact duplicates, near duplicates and empty rows."""
        rows = []
        while len(rows) < count:
            draw = self.random()
            if rows and draw < 0.3:
                changed_fields = self.sample(fields[1:], self.randrange(2))
                rows.append(
                    self.choice(rows)
                    | {name: self.value(name) for name in changed_fields}
                )
            else:
                values = {
                    name: self.value(name) if draw < 0.95 else None for name in fields
                }
                rows.append(values | {"codsap": self.code(valid_codes)})
        return rows

    def extract(self, spec):
        days = [DAYS[0], DAYS[0], *self.sample(DAYS[1:], 3)]
        lines = self.rows(spec.fields, 160, range(212, 240))
        lines += [self.choice(lines) | {"codsap": code} for code in EDGE_CASE_CODES]
        for line, line_id in zip(
            lines, self.sample(range(-(10**15), 10**15), len(lines))
        ):
            day = self.choice(days)
            delay = timedelta(
                hours=self.choice([2, 2, 2, 26, 80]), seconds=self.random() * 5000
            )
            arrived_at = datetime(day.year, day.month, day.day) + delay
            line.update(line_id=line_id, file_date=day, arrived_at=arrived_at)
        return lines

    def csv_line(self, columns):
        row = self.rows([name.lower() for name in columns], 1, range(212, 240))[0]
        line = ",".join(self.csv_cell(row[name.lower()]) for name in columns)
        truncated = line[: self.randrange(len(line) + 1)]
        malformed_lines = [
            "",
            "  ",
            "\t",
            truncated,
            truncated,
            f"{line},,x",
            '201,"',
            '201,"a\\',
            ",".join(columns),
        ]
        return self.choice(malformed_lines) if self.random() < 0.4 else line

    def csv_cell(self, value):
        text = (value or "").replace("\n", " ")
        if "," in text or text.startswith('"') or self.random() < 0.1:
            return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return text

    def landing(self):
        def shuffle_columns(spec, *extra_columns):
            return self.sample(
                [*spec.fields, *extra_columns], len(spec.fields) + len(extra_columns)
            )

        headers = {
            "sap-20240311.csv": shuffle_columns(
                SAP, "Zona", "a.b `c`", "twice", "TWICE", "", "id"
            ),
            "sap-20240312.csv": [name.upper() for name in SAP.fields],
            "sap-20240313.csv": [*SAP.fields, "CodSap"],
            "comunicaciones-20240311.csv": shuffle_columns(
                COMUNICACIONES, "zona", "line_id"
            ),
            "comunicaciones-20240312.csv": COMUNICACIONES.fields[:-1],
            "webRedes-20240310.csv": shuffle_columns(WEBREDES, "zona"),
            "webRedes-20240312.csv": [" codsap", *WEBREDES.fields[1:]],
            "webRedes-20240313.csv": None,
            "webRedes-20240230.csv": WEBREDES.fields,
            "webredes-20240311.csv": WEBREDES.fields,
            "../sap-20240314.csv": SAP.fields,
            "_odd: {name}*.csv": ["a", "b"],
            "..": ["a", "b"],
        }
        files = [
            {
                "file_name": name,
                "arrived_at": datetime(2024, 3, self.randrange(11, 30)),
                "header": columns and ",".join(columns),
            }
            for name, columns in {**headers, "sap-20240315.csv": SAP.fields}.items()
        ]
        file_names = self.choices([*headers, "sap-20240316.csv"], k=400)
        lines = [
            {
                "line_id": line_id,
                "file_name": name,
                "line_text": self.csv_line(headers.get(name) or ["a", "b"]),
            }
            for name, line_id in zip(
                file_names, self.sample(range(-(10**15), 10**15), len(file_names))
            )
        ]
        return files, lines


def make_tables(seed):
    """Generate all input tables as Arrow tables, keyed by name."""
    generator = _TestDataGenerator(seed)
    records = generator.rows(RECORD_SCHEMA.names[1:], 90, range(201, 226))
    for record in generator.sample(records, 30):
        record.update(
            unidadvolumen="ml", unidadpeso=" g", volumen=generator.choice(["7", "9.5"])
        )
    for record in records:
        record["_id"] = f"{generator.getrandbits(96):024x}"
    files, lines = generator.landing()
    ids = [record["_id"] for record in records] + ["unknown"]
    labels = [
        {
            "label_id": label_id,
            "id_a": generator.choice(ids),
            "id_b": generator.choice(ids),
            "same_product": generator.choice([True, False, None]),
        }
        for label_id in range(60)
    ]
    tables = {
        "golden_records": pa.Table.from_pylist(records, RECORD_SCHEMA),
        "landing_files": pa.Table.from_pylist(files),
        "landing_lines": pa.Table.from_pylist(lines),
        "match_labels": pa.Table.from_pylist(labels),
    }
    for spec in SOURCES:
        name = spec.name.lower()
        warehouse_rows = generator.rows(
            spec.fields, 30, range(220, 245)
        ) + generator.sample(records, 30)
        tables[f"{name}_extract"] = pa.Table.from_pylist(
            generator.extract(spec), extract_schema(spec)
        )
        tables[f"warehouse_{name}"] = pa.Table.from_pylist(
            warehouse_rows, raw_schema(spec)
        )
    tables["sap_small_files"] = tables["sap_extract"].slice(0, 18)
    return tables


def write_tables(folder, tables):
    for name, table in tables.items():
        pq.write_table(table, f"{folder}/{name}.parquet")
