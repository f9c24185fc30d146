from tests.llm.corpus import either_plan

__all__ = ["either_plan"]
