"""Raw screening record layout, codebooks and the two model presets.

A raw screening record is 45 text fields addressed by position, followed by
two load columns (``lote``, ``recibido``). Jobs bind positions to names once,
at the scan, and never rely on the input's own column names.
"""

from __future__ import annotations

from dataclasses import dataclass

# Names of the 45 raw text fields, in position order 0-44.
RAW_FIELDS: tuple[str, ...] = (
    "edad", "id_registro", "genero", "etnia", "zona", "sede", "fecha_consulta",
    "escolaridad", "id_paciente", "regimen", "fumador", "diabetes", "has", "htadm",
    "glicemia", "hba1c", "enf_coronaria", "t_sistolica", "t_diastolica",
    "frec_cardiaca", "colesterol_total", "hdl", "trigliceridos", "ldl", "tfg",
    "rcv_global", "puntaje_riesgo", "cod_profesional", "programa", "glicemia_ayuno",
    "hemoglobina", "perimetro_abdominal", "presion_media", "peso", "talla", "imc",
    "clasif_imc", "creatinina", "albumina", "microalbuminuria", "relacion_alb_creat",
    "estadio_tfg", "estado_irc", "observaciones", "farmacos_antihipertensivos",
)
N_RAW_FIELDS = len(RAW_FIELDS)
LOAD_COLUMNS: tuple[str, ...] = ("lote", "recibido")
RAW_COLUMNS: tuple[str, ...] = RAW_FIELDS + LOAD_COLUMNS

RECORD_ID = "id_registro"
RECORD_ID_POSITION = 1
PATIENT_ID = "id_paciente"
SITE = "sede"
VISIT_DATE = "fecha_consulta"


@dataclass(frozen=True)
class Codebook:
    """Exact-match text to code map; any other text gets ``default``."""

    codes: tuple[tuple[str, int], ...]
    default: int

    def as_dict(self) -> dict[str, int]:
        return dict(self.codes)


# Codebooks of the coded fields. Matching is exact: case, accents and
# surrounding spaces all count, and every other text gets the catch-all code.
ETHNICITY = Codebook(
    (("Afrocolombiano", 1), ("Blanco", 2), ("Indigena", 3), ("Mestizo", 4)), default=5
)
ZONE = Codebook((("Rural", 1), ("Urbana", 2)), default=3)
YES_NO = Codebook((("Si", 1), ("No", 2)), default=3)
CARDIO_RISK = Codebook(
    (("ALTO", 1), ("INTERMEDIO", 2), ("LATENTE", 3), ("MUY ALTO", 4)), default=5
)
KIDNEY_STAGE = Codebook(
    (
        ("ERC LEVE", 1),
        ("ERC MODERADA", 2),
        ("ERC SEVERA", 3),
        ("NORMAL", 4),
        ("RIÑON TERMINAL", 5),
    ),
    default=6,
)


@dataclass(frozen=True)
class FieldSpec:
    """One model field: output name, raw position, kind and optional codebook.

    kind is ``int`` (strict integer text), ``float`` (decimal text) or
    ``code`` (exact-match recode through ``codebook``).
    """

    name: str
    position: int
    kind: str
    codebook: Codebook | None = None

    @property
    def raw_name(self) -> str:
        return RAW_FIELDS[self.position]

    @property
    def dtype(self) -> str:
        return "double" if self.kind == "float" else "bigint"


LABEL = "DIABETES"

# The 25 model fields in full-cohort order (the label is seventh).
FULL_FIELDS: tuple[FieldSpec, ...] = (
    FieldSpec("EDAD", 0, "int"),
    FieldSpec("GENERO", 2, "int"),
    FieldSpec("ETNIA", 3, "code", ETHNICITY),
    FieldSpec("ZONA", 4, "code", ZONE),
    FieldSpec("ESCOLARIDAD", 7, "int"),
    FieldSpec("FUMADOR", 10, "code", YES_NO),
    FieldSpec("DIABETES", 11, "code", YES_NO),
    FieldSpec("HAS", 12, "code", YES_NO),
    FieldSpec("HTADM", 13, "code", YES_NO),
    FieldSpec("GLICEMIA", 14, "int"),
    FieldSpec("ENF_CORONARIA", 16, "code", YES_NO),
    FieldSpec("T_SISTOLICA", 17, "int"),
    FieldSpec("T_DIASTOLICA", 18, "int"),
    FieldSpec("COLESTEROL_TOTAL", 20, "int"),
    FieldSpec("TRIGLICERIDOS", 22, "float"),
    FieldSpec("RCV_GLOBAL", 25, "code", CARDIO_RISK),
    FieldSpec("GLICEMIA_AYUNO", 29, "int"),
    FieldSpec("PERIMETRO_ABDOMINAL", 31, "int"),
    FieldSpec("PESO", 33, "int"),
    FieldSpec("TALLA", 34, "int"),
    FieldSpec("IMC", 35, "int"),
    FieldSpec("CREATININA", 37, "int"),
    FieldSpec("MICROALBUMINURIA", 39, "float"),
    FieldSpec("ESTADO_IRC", 42, "code", KIDNEY_STAGE),
    FieldSpec("FARMACOS_ANTIHIPERTENSIVOS", 44, "int"),
)
_BY_NAME = {f.name: f for f in FULL_FIELDS}

# The 8 core fields in core-cohort order (the label is last).
CORE_FIELDS: tuple[FieldSpec, ...] = tuple(
    _BY_NAME[n]
    for n in (
        "EDAD", "GENERO", "ETNIA", "GLICEMIA", "PERIMETRO_ABDOMINAL", "RCV_GLOBAL", "IMC",
        "DIABETES",
    )
)

CORE_PREDICTORS: tuple[str, ...] = tuple(f.name for f in CORE_FIELDS if f.name != LABEL)
FULL_PREDICTORS: tuple[str, ...] = tuple(f.name for f in FULL_FIELDS if f.name != LABEL)

# Fields the coded-field reports look at, with their codebooks.
CODED_FIELDS: tuple[FieldSpec, ...] = tuple(f for f in FULL_FIELDS if f.kind == "code")


def field(name: str) -> FieldSpec:
    """Return the model field spec called ``name``."""
    return _BY_NAME[name]


def raw_kind(position: int) -> str:
    """Kind of a raw position for profiling: integer, decimal, code or text."""
    for f in FULL_FIELDS:
        if f.position == position:
            return {"int": "integer", "float": "decimal", "code": "code"}[f.kind]
    return "text"
