"""Readers and writers: lake tables, landed CSV lines, shapefiles, JDBC."""
