"""DataFrame -> DataFrame building blocks; each works on batch and streaming input
unless its docstring says otherwise."""
