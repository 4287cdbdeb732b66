"""Tables maintained incrementally from the stream of sales reports.

Reports can arrive years late and must still be processed, so no watermarks are used. Every micro-batch ends in
an idempotent write, so the results do not depend on restarts or batch sizes.
"""
