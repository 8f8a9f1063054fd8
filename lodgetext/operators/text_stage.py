"""Text cleaning as a step of Spark ML pipelines, saved and loaded with them."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, CountVectorizer, NGram, Normalizer, RegexTokenizer, SQLTransformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgetext.functions import text as T
from lodgetext.operators.features import VOCAB_SIZE


class TextNormalizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the normalised text and a flag for rows whose text is missing; those become ''.

    A session that loads the step needs this package, and nothing else.
    """

    errorCol = Param(Params._dummy(), "errorCol", "column that marks missing texts", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol: str = "nombre", outputCol: str = "norm_text", errorCol: str = "text_error"):
        super().__init__()
        self._setDefault(inputCol="nombre", outputCol="norm_text", errorCol="text_error")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = F.col(self.getInputCol())
        return dataset.withColumns({self.getOutputCol(): T.match_text(text),
                                    self.getOrDefault(self.errorCol): text.isNull()})


def raw_text_classifier(label_col: str = "label") -> Pipeline:
    """Naive Bayes over TF-IDF of words and word pairs, with the cleaning of raw texts as first step."""
    return Pipeline(stages=[
        TextNormalizer(),
        RegexTokenizer(inputCol="norm_text", outputCol="_words", pattern=T.WORD_TOKEN, gaps=False),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__"),
        CountVectorizer(inputCol="_terms", outputCol="_counts", vocabSize=VOCAB_SIZE),
        IDF(inputCol="_counts", outputCol="_weights"),
        Normalizer(inputCol="_weights", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol=label_col),
    ])
