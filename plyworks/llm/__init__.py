"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with a long `doc_id` and a string `text`. Unless documented otherwise:

- each input row produces one output row, so empty input produces empty output;
- rows with the same id and text are the same document and get the same result;
- rows with the same id but different text are distinct documents, and null ids sort last;
- null text is treated as empty, but stays null when the text is returned;
- other columns never affect the result. Operators that add columns pass them through, overwriting
  any that have the same name as an added column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
