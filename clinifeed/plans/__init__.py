"""The batch pipeline: validate and stage input files, then load the tables from staging."""
