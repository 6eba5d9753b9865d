This is not valid SQL, on purpose: a file whose name does not start with a number is never run.
