from spinmart.llm.cli import main

main()
