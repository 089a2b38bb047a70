"""Tables maintained incrementally with Structured Streaming.

Each ``start_...`` function takes input streams and an output directory and returns its active queries. With a trigger
interval, the queries run indefinitely; without one, they process all available data and stop. Restarting with the same
directory resumes from the checkpoint. Reports can be revised years after the earthquake, so no query sets a watermark
or drops late data.
"""
