"""Physical-plan checks: what a job's plan must and must not contain."""

from tablewright.plans.inspect import PlanFindings, inspect_plan, physical_plan

__all__ = ["PlanFindings", "inspect_plan", "physical_plan"]
