from topupflow.cli.commands import main

main()
