"""Structured Streaming jobs that incrementally update output tables as input files arrive.

Each job processes all new files, stops, and returns its output table. Calling it again with the
same ``output_dir`` resumes from the checkpoint.
"""
