import os
import re

import pytest
from tokenizers import Tokenizer

from starfit.llm.queries import TOKENIZER
from starfit.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(TOKENIZER)


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that maps text to token ids using the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def no_python_in_plans(spark):
    """Fail the test if any query it runs has a Python UDF in its physical plan."""

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    prior_executions = list_executions()
    last_prior_id = (
        prior_executions.last().executionId() if prior_executions.size() else -1
    )
    yield
    newest_first = list_executions().reverseIterator()
    while (
        newest_first.hasNext()
        and (execution := newest_first.next()).executionId() > last_prior_id
    ):
        assert not re.search(
            "EvalPython|InPandas|InArrow", execution.physicalPlanDescription()
        )
