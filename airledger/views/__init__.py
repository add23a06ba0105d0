"""The five monthly views and their underlying rollup."""
