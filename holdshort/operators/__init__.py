"""Generic DataFrame operators for labelled data. Callers specify which columns to use."""
