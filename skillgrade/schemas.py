"""Schemas of the tables that the library reads and writes."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Ids and roles of the rated person and the rater. With the chapter name or key, they identify an assessment.
PEOPLE_COLUMNS = ("matricula", "rol", "matricula_calificador", "rol_calificador")
ASSESSMENT_NAME_COLUMNS = (*PEOPLE_COLUMNS, "chapter")
ASSESSMENT_KEY_COLUMNS = (*PEOPLE_COLUMNS, "fk_chapter")

_ASSESSMENT_NAME_FIELDS = dict.fromkeys(ASSESSMENT_NAME_COLUMNS, "string")
_STAGING_FIELDS = {"id_carga": "bigint", "fecha": "int", **_ASSESSMENT_NAME_FIELDS}
_SHEET_ROW_FIELDS = {
    "source_file": "string",
    "row_index": "bigint",
    **_ASSESSMENT_NAME_FIELDS,
}
_ARCHIVE_SCHEMA = {
    "ruta": "string",
    "modificado_en": "timestamp",
    "contenido": "binary",
}
_FACT_FIELDS = {
    "fk_fecha": "int",
    **dict.fromkeys(PEOPLE_COLUMNS, "string"),
    "fk_chapter": "bigint",
}
_LEVEL_FIELDS = {"n_nivel": "int", "nivel": "string"}
_REMARK_FIELDS = {"flag_conocimiento": "int", "comentario": "string"}

INPUT_SCHEMAS: Mapping[str, Schema] = {
    "resultado_capacidad": {
        **_STAGING_FIELDS,
        "capacidad": "string",
        "n_nivel": "int",
        **_REMARK_FIELDS,
    },
    "resultado_comportamiento": {
        **_STAGING_FIELDS,
        "comportamiento": "string",
        "n_nivel": "int",
    },
    "solicitud_carga": {
        "id_solicitud": "bigint",
        "id_carga": "bigint",
        "accion_carga": "string",
        "solicitado_en": "timestamp",
    },
    "d_chapter": {"pk_chapter": "bigint", "descripcion": "string"},
    "d_capacidad": {"pk_capacidad": "bigint", "descripcion": "string"},
    "d_comportamiento": {"pk_comportamiento": "bigint", "descripcion": "string"},
    "f_capacidad_categoria": {
        "fk_chapter": "bigint",
        "rol": "string",
        "fk_capacidad": "bigint",
        "subcategoria_capacidad": "string",
        "fk_fecha_fin": "int",
    },
    "archivos": _ARCHIVE_SCHEMA,
    "archivo_catalogo": _ARCHIVE_SCHEMA,
    "hoja_capacidades": {
        **_SHEET_ROW_FIELDS,
        "capacidad": "string",
        "n_nivel": "double",
        "observacion": "string",
    },
    "hoja_comportamiento": {
        **_SHEET_ROW_FIELDS,
        "competencia": "string",
        "n_nivel": "double",
        "evidencia": "string",
    },
    "hoja_categoria": {
        "row_index": "bigint",
        "rol": "string",
        "chapter": "string",
        "capacidad": "string",
        "subcategoria_capacidad": "string",
        "observacion": "string",
    },
}

CAPABILITY_FACT_SCHEMA: Schema = {
    **_FACT_FIELDS,
    "fk_capacidad": "bigint",
    **_LEVEL_FIELDS,
    **_REMARK_FIELDS,
}
BEHAVIOUR_FACT_SCHEMA: Schema = {
    **_FACT_FIELDS,
    "fk_comportamiento": "bigint",
    **_LEVEL_FIELDS,
}
OVERALL_FACT_SCHEMA: Schema = {**_FACT_FIELDS, **_LEVEL_FIELDS}


def to_ddl(schema: Schema) -> str:
    """Return the schema as a DDL string accepted by Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
