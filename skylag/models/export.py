"""Export a fitted recipe as a standard MLlib ``PipelineModel`` that can be loaded and chained without this library."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql.types import StructType

from skylag.functions.values import quoted
from skylag.models.recipe import RegressionModel
from skylag.operators.vocabulary import Vocabulary, index_name


def as_pipeline_model(
    model: RegressionModel, schema: StructType, max_vocabulary_bytes: int = 64 << 20
) -> PipelineModel:
    """Build a pipeline that imputes, indexes, assembles the selected ``features`` and adds a ``prediction`` column.

    No stage reads the label. ``schema`` is the schema of the training data. MLlib keeps vocabularies in memory, so
    one larger than ``max_vocabulary_bytes`` is rejected; such a model can only be saved in this library's format.
    """
    encoder, linear = model.encoder, model.linear
    impute_exprs = {
        column: sql
        for column, sql in encoder.imputer.fills_sql(schema).items()
        if column != linear.label
    }
    passthrough_sql = (
        f"* EXCEPT ({', '.join(map(quoted, impute_exprs))})" if impute_exprs else "*"
    )
    select_sql = ", ".join(
        [
            passthrough_sql,
            *(f"{sql} AS {quoted(column)}" for column, sql in impute_exprs.items()),
        ]
    )
    not_null_sql = " AND ".join(
        ["true", *(f"{quoted(column)} IS NOT NULL" for column in encoder.required)]
    )
    stages = [
        SQLTransformer(
            statement=f"SELECT * FROM (SELECT {select_sql} FROM __THIS__) WHERE {not_null_sql}"
        )
    ]
    if encoder.vocabulary.parts:
        stages.append(
            _build_string_indexer(
                encoder.vocabulary, encoder.invalid_categories, max_vocabulary_bytes
            )
        )
    if linear.weights:
        stages.append(
            VectorAssembler(
                inputCols=list(linear.weights),
                outputCol="features",
                handleInvalid="keep",
            )
        )
    return PipelineModel(
        [
            *stages,
            SQLTransformer(
                statement=f"SELECT *, {linear.prediction_sql()} AS prediction FROM __THIS__"
            ),
        ]
    )


def _build_string_indexer(
    vocabulary: Vocabulary, handle_invalid: str, max_bytes: int
) -> StringIndexerModel:
    if oversized_cols := [
        column
        for column, table in vocabulary.parts.items()
        if table.n_bytes > max_bytes
    ]:
        raise ValueError(
            f"The vocabularies of {oversized_cols} are too large for a model that is held in memory"
        )
    columns = list(vocabulary.parts)
    label_arrays = [
        table.rows.toArrow().sort_by("category_index")["category"].to_pylist()
        for table in vocabulary.parts.values()
    ]
    return StringIndexerModel.from_arrays_of_labels(
        label_arrays, columns, list(map(index_name, columns)), handle_invalid
    )
