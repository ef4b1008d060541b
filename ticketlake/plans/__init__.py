"""Jobs that read stored inputs, compose the operators and return or write results."""
