"""Structured Streaming jobs that incrementally update tables as input files arrive.

Each job processes new input, then returns the table it maintains. Rerunning it with the same
``output_dir`` resumes from its checkpoint. Reports can arrive years late, so no job sets a
watermark and late data is never dropped.
"""
