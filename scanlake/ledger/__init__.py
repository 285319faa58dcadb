"""Run history: tool calls, step outcomes, counters and failures."""
